-- Seeds, expanded concepts, matching records and persons per seeded set.
SELECT s.phenotype_id, s.role, s.domain, s.n_seeds,
       (SELECT count(*) FROM concept_sets c WHERE c.phenotype_id = s.phenotype_id AND c.role = s.role AND c.domain = s.domain) AS n_concepts,
       (SELECT count(*) FROM dated_events e JOIN concept_sets c ON c.domain = e.domain AND c.concept_id = e.concept_id
        WHERE c.phenotype_id = s.phenotype_id AND c.role = s.role AND c.domain = s.domain) AS n_events,
       (SELECT count(DISTINCT e.person_id) FROM dated_events e JOIN concept_sets c ON c.domain = e.domain AND c.concept_id = e.concept_id
        WHERE c.phenotype_id = s.phenotype_id AND c.role = s.role AND c.domain = s.domain) AS n_persons
FROM (SELECT phenotype_id, role, domain, count(*) AS n_seeds FROM seeds GROUP BY 1, 2, 3) s
