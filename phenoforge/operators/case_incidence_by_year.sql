-- First case events per 1,000 person-years of record, counted person by person and year by year.
, spans AS (
  SELECT person_id, min(event_date) AS first_date, max(event_date) AS last_date FROM dated_events GROUP BY 1
),
at_risk AS (
  SELECT u.phenotype_id, s.first_date, least(s.last_date, coalesce(f.first_case_date, s.last_date)) AS last_date, f.first_case_date
  FROM universe u JOIN spans s ON s.person_id = u.person_id
  LEFT JOIN first_case f ON f.phenotype_id = u.phenotype_id AND f.person_id = u.person_id
),
by_year AS (
  SELECT phenotype_id, unnest(range(year(first_date), year(last_date) + 1)) AS year, first_date, last_date, first_case_date FROM at_risk
)
SELECT phenotype_id, CAST(year AS INTEGER) AS year, count(*) AS n_persons,
       CAST(sum(datediff('day', greatest(first_date, make_date(year, 1, 1)), least(last_date, make_date(year, 12, 31))) + 1) AS BIGINT) AS person_days,
       count(*) FILTER (year(first_case_date) = year) AS n_new,
       1000 * n_new / (person_days / 365.25) AS rate
FROM by_year GROUP BY ALL
