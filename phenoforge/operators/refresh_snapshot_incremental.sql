-- Whatever the batching, the refreshed curated rows equal the current standard rows of the whole input.
SELECT e.domain, e.occurrence_id, e.person_id, e.concept_id, e.event_date, e.etl_load_time
FROM current_events e JOIN concept c ON c.concept_id = e.concept_id
WHERE c.domain_id = e.domain AND c.standard_concept = 'S'
