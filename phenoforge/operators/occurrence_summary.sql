-- Per definition, role, domain and person: date range, ages and distinct dates.
SELECT m.phenotype_id, m.role, m.domain, m.person_id, min(m.event_date) AS min_date, max(m.event_date) AS max_date,
       count(DISTINCT m.event_date) AS n_dates,
       datediff('day', any_value(p.dob), min(m.event_date)) / 365.25 AS min_age,
       datediff('day', any_value(p.dob), max(m.event_date)) / 365.25 AS max_age
FROM matches m LEFT JOIN cb_search_person p ON p.person_id = m.person_id
GROUP BY 1, 2, 3, 4
