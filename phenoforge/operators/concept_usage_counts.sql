-- Records, persons and dates per recorded concept, with curation's verdict.
SELECT u.domain, u.concept_id, u.n_records, u.n_persons, u.first_date, u.last_date, c.concept_name,
       c.domain_id AS concept_domain, c.standard_concept,
       coalesce(c.domain_id = u.domain AND c.standard_concept = 'S', false) AS kept
FROM (
  SELECT domain, concept_id, count(*) AS n_records, count(DISTINCT person_id) AS n_persons,
         min(event_date) AS first_date, max(event_date) AS last_date
  FROM current_events GROUP BY 1, 2
) u LEFT JOIN concept c ON c.concept_id = u.concept_id
