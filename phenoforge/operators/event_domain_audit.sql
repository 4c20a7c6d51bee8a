-- Current records curation drops, per domain and first applicable reason.
SELECT domain, reason, count(*) AS n_records, count(DISTINCT person_id) AS n_persons, count(DISTINCT concept_id) AS n_concepts
FROM (
  SELECT e.domain, e.person_id, e.concept_id,
         CASE WHEN e.concept_id = 0 THEN 'no_matching_concept'
              WHEN c.concept_id IS NULL THEN 'unknown_concept'
              WHEN c.standard_concept IS DISTINCT FROM 'S' THEN 'non_standard'
              WHEN c.domain_id <> e.domain THEN 'wrong_domain' END AS reason
  FROM current_events e LEFT JOIN concept c ON c.concept_id = e.concept_id
) WHERE reason IS NOT NULL
GROUP BY 1, 2
