-- First and last date, records and distinct dates per person and concept.
SELECT domain, person_id, concept_id, min(event_date) AS first_date, max(event_date) AS last_date,
       count(*) AS n_records, count(DISTINCT event_date) AS n_dates
FROM dated_events GROUP BY 1, 2, 3
