-- Listed ids that can never match a curated event.
SELECT * FROM (
  SELECT l.phenotype_id, l.role, l.domain, l.concept_id,
         CASE WHEN c.concept_id IS NULL THEN 'unknown'
              WHEN c.standard_concept IS DISTINCT FROM 'S' THEN 'non_standard'
              WHEN c.domain_id <> l.domain THEN 'wrong_domain' END AS reason
  FROM (SELECT DISTINCT phenotype_id, role, domain, concept_id FROM listed WHERE concept_id IS NOT NULL) l
  LEFT JOIN concept c ON c.concept_id = l.concept_id
) WHERE reason IS NOT NULL
