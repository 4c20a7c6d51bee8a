-- Record depth per person over dated curated events.
SELECT e.person_id, min(e.event_date) AS first_date, max(e.event_date) AS last_date,
       CAST(datediff('day', min(e.event_date), max(e.event_date)) AS INTEGER) AS span_days,
       count(DISTINCT e.event_date) AS n_dates,
       count(*) FILTER (WHERE e.domain = 'Condition') AS n_condition_records,
       count(*) FILTER (WHERE e.domain = 'Procedure') AS n_procedure_records,
       e.person_id IN (SELECT person_id FROM cb_search_person WHERE person_id IS NOT NULL) AS in_person_table
FROM dated_events e GROUP BY e.person_id
