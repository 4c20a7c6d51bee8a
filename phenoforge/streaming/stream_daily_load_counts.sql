-- Raw rows and distinct records per domain and load day over the whole feeds.
SELECT domain, load_date, count(*) AS n_rows, count(DISTINCT occurrence_id) AS n_records
FROM (
  SELECT 'Condition' AS domain, CAST(etl_load_time AS DATE) AS load_date, condition_occurrence_id AS occurrence_id
  FROM condition_occurrence
  UNION ALL
  SELECT 'Procedure', CAST(etl_load_time AS DATE), procedure_occurrence_id FROM procedure_occurrence
) r
GROUP BY domain, load_date
