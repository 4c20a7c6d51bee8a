-- Cases with a procedure up to 90 days after or before a diagnosis, or on its day.
, diagnosis_days AS (
  SELECT DISTINCT c.phenotype_id, c.person_id, m.event_date
  FROM cases c JOIN matches m ON m.phenotype_id = c.phenotype_id AND m.person_id = c.person_id
  WHERE m.role = 'case' AND m.domain = 'Condition'
),
around AS (
  SELECT d.phenotype_id, d.person_id, p.procedure_concept_id, datediff('day', d.event_date, p.procedure_date) AS days
  FROM diagnosis_days d JOIN std_proc p ON p.person_id = d.person_id
  WHERE abs(datediff('day', d.event_date, p.procedure_date)) <= 90
)
SELECT phenotype_id, procedure_concept_id,
       count(DISTINCT person_id) FILTER (days > 0) AS n_after,
       count(DISTINCT person_id) FILTER (days < 0) AS n_before,
       count(DISTINCT person_id) FILTER (days = 0) AS n_same_day
FROM around GROUP BY 1, 2
