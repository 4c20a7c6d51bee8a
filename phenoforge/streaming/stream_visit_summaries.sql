-- Visits over the whole feeds: the current records of each visit and person.
, visit_records AS (
  SELECT visit_occurrence_id, person_id, 1 AS c, 0 AS p, condition_start_date AS day FROM ranked_cond WHERE rn = 1
  UNION ALL
  SELECT visit_occurrence_id, person_id, 0, 1, procedure_date FROM ranked_proc WHERE rn = 1
)
SELECT visit_occurrence_id, person_id, CAST(sum(c) AS BIGINT) AS n_conditions, CAST(sum(p) AS BIGINT) AS n_procedures,
       min(day) AS first_date, max(day) AS last_date
FROM visit_records WHERE visit_occurrence_id IS NOT NULL AND person_id IS NOT NULL GROUP BY 1, 2
