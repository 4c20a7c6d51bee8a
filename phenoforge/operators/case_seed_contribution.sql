-- Cases that each case seed brings in, and those that no other seed of the definition covers.
, cover AS (
  SELECT phenotype_id, domain AS seed_domain, concept_id AS seed, domain, concept_id FROM seeds WHERE role = 'case'
  UNION
  SELECT s.phenotype_id, s.domain, s.concept_id, s.domain, h.descendant_concept_id
  FROM seeds s JOIN hier h ON h.domain = s.domain AND h.ancestor_concept_id = s.concept_id
  WHERE s.role = 'case'
),
covered AS (
  SELECT DISTINCT c.phenotype_id, c.person_id, v.seed_domain, v.seed
  FROM cases c
  JOIN matches m ON m.phenotype_id = c.phenotype_id AND m.person_id = c.person_id AND m.role = 'case'
  JOIN cover v ON v.phenotype_id = m.phenotype_id AND v.domain = m.domain AND v.concept_id = m.concept_id
),
sole AS (
  SELECT phenotype_id, person_id FROM covered GROUP BY 1, 2 HAVING count(*) = 1
)
SELECT s.phenotype_id, s.domain, s.concept_id, count(c.person_id) AS n_cases, count(o.person_id) AS n_only
FROM seeds s
LEFT JOIN covered c ON c.phenotype_id = s.phenotype_id AND c.seed_domain = s.domain AND c.seed = s.concept_id
LEFT JOIN sole o ON o.phenotype_id = c.phenotype_id AND o.person_id = c.person_id
WHERE s.role = 'case'
GROUP BY 1, 2, 3
