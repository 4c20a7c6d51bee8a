-- Current version of every occurrence record, with its number of load times and raw rows.
SELECT 'Condition' AS domain, c.condition_occurrence_id AS occurrence_id, c.person_id,
       c.condition_concept_id AS concept_id, c.condition_start_date AS event_date, c.etl_load_time,
       CAST(g.nv AS INTEGER) AS n_versions, CAST(g.nr AS INTEGER) AS n_rows
FROM cur_cond c JOIN (
  SELECT condition_occurrence_id, count(DISTINCT etl_load_time) AS nv, count(*) AS nr
  FROM condition_occurrence GROUP BY 1) g ON g.condition_occurrence_id = c.condition_occurrence_id
UNION ALL
SELECT 'Procedure', c.procedure_occurrence_id, c.person_id, c.procedure_concept_id, c.procedure_date, c.etl_load_time,
       CAST(g.nv AS INTEGER), CAST(g.nr AS INTEGER)
FROM cur_proc c JOIN (
  SELECT procedure_occurrence_id, count(DISTINCT etl_load_time) AS nv, count(*) AS nr
  FROM procedure_occurrence GROUP BY 1) g ON g.procedure_occurrence_id = c.procedure_occurrence_id
