-- Current records with a null person or one unknown to the person table.
SELECT domain, occurrence_id, person_id, 'null_person' AS reason FROM current_events WHERE person_id IS NULL
UNION ALL
SELECT domain, occurrence_id, person_id, 'unknown_person' FROM current_events
WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM cb_search_person WHERE person_id IS NOT NULL)
