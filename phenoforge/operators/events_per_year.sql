-- Current dated records and persons per domain and year, with the curated share.
SELECT e.domain, CAST(year(e.event_date) AS INTEGER) AS year, count(*) AS n_records,
       count(DISTINCT e.person_id) AS n_persons,
       count(*) FILTER (WHERE c.domain_id = e.domain AND c.standard_concept = 'S') AS n_standard
FROM current_events e LEFT JOIN concept c ON c.concept_id = e.concept_id
WHERE e.event_date IS NOT NULL
GROUP BY 1, 2
