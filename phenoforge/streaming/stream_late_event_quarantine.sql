-- Distinct raw rows loaded more than 30 days after their event date.
SELECT DISTINCT domain, occurrence_id, etl_load_time, person_id, event_date,
       CAST(date_diff('day', event_date, CAST(etl_load_time AS DATE)) AS INTEGER) AS lag_days
FROM (
  SELECT 'Condition' AS domain, condition_occurrence_id AS occurrence_id, etl_load_time, person_id,
         condition_start_date AS event_date
  FROM condition_occurrence
  UNION ALL
  SELECT 'Procedure', procedure_occurrence_id, etl_load_time, person_id, procedure_date FROM procedure_occurrence
) r
WHERE event_date IS NOT NULL AND date_diff('day', event_date, CAST(etl_load_time AS DATE)) > 30
