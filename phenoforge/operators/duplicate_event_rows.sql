-- Occurrence ids with more than one raw row.
SELECT domain, occurrence_id, CAST(n_rows AS INTEGER) AS n_rows, CAST(n_versions AS INTEGER) AS n_versions,
       CAST(n_rows - n_versions AS INTEGER) AS n_exact_repeats, n_variants > 1 AS changed
FROM (
  SELECT domain, occurrence_id, count(*) AS n_rows, count(DISTINCT etl_load_time) AS n_versions,
         count(DISTINCT (coalesce(CAST(concept_id AS VARCHAR), '~'), coalesce(CAST(event_date AS VARCHAR), '~'))) AS n_variants
  FROM (
    SELECT 'Condition' AS domain, condition_occurrence_id AS occurrence_id, condition_concept_id AS concept_id,
           condition_start_date AS event_date, etl_load_time FROM condition_occurrence
    UNION ALL
    SELECT 'Procedure', procedure_occurrence_id, procedure_concept_id, procedure_date, etl_load_time FROM procedure_occurrence
  ) GROUP BY 1, 2
) WHERE n_rows > 1
