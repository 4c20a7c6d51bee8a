-- Every dated standard procedure with the latest condition on or before its day.
SELECT p.procedure_occurrence_id, p.person_id, p.procedure_concept_id, p.procedure_date,
       c.condition_occurrence_id, c.condition_concept_id, c.condition_start_date,
       CAST(datediff('day', c.condition_start_date, p.procedure_date) AS INTEGER) AS days_since
FROM std_proc p
LEFT JOIN LATERAL (
  SELECT * FROM std_cond c WHERE c.person_id = p.person_id AND c.condition_start_date <= p.procedure_date
  ORDER BY c.condition_start_date DESC, c.condition_occurrence_id DESC LIMIT 1
) c ON true
WHERE p.person_id IS NOT NULL AND p.procedure_date IS NOT NULL
