-- Per definition, base-universe persons with a dated current standard record in its case set.
SELECT d.phenotype_id, count(DISTINCT m.person_id) AS n_persons
FROM (SELECT DISTINCT phenotype_id FROM defs) d
LEFT JOIN (
  SELECT s.phenotype_id, e.person_id
  FROM dated_events e
  JOIN concept_sets s ON s.role = 'case' AND s.domain = e.domain AND s.concept_id = e.concept_id
  WHERE e.person_id IN (SELECT person_id FROM base)
) m ON m.phenotype_id = d.phenotype_id
GROUP BY d.phenotype_id
