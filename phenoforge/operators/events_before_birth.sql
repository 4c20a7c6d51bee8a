-- Dated curated records before the person's birth.
SELECT e.domain, e.occurrence_id, e.person_id, e.event_date, p.dob,
       CAST(datediff('day', e.event_date, p.dob) AS INTEGER) AS days_before
FROM dated_events e JOIN cb_search_person p ON p.person_id = e.person_id
WHERE p.dob IS NOT NULL AND p.dob > e.event_date
