-- For every case, its distinct case dates, how many lie at least 30 days apart, and the first that confirms the first.
, person_dates AS (
  SELECT DISTINCT c.phenotype_id, c.person_id, m.event_date
  FROM cases c JOIN matches m ON m.phenotype_id = c.phenotype_id AND m.person_id = c.person_id AND m.role = 'case'
),
next_dates AS (
  SELECT a.phenotype_id, a.person_id, a.event_date, min(b.event_date) AS next_date
  FROM person_dates a LEFT JOIN person_dates b
    ON b.phenotype_id = a.phenotype_id AND b.person_id = a.person_id AND datediff('day', a.event_date, b.event_date) >= 30
  GROUP BY 1, 2, 3
),
lists AS (
  SELECT phenotype_id, person_id, list(event_date ORDER BY event_date) AS dates FROM person_dates GROUP BY 1, 2
)
SELECT l.phenotype_id, l.person_id, CAST(len(l.dates) AS BIGINT) AS n_dates,
       CAST(list_reduce(list_prepend({'d': DATE '1000-01-01', 'n': 0}, list_transform(l.dates, lambda x: {'d': x, 'n': 0})),
            lambda a, b: CASE WHEN datediff('day', a.d, b.d) >= 30 THEN {'d': b.d, 'n': a.n + 1} ELSE a END).n AS BIGINT) AS n_spaced,
       n.next_date AS confirmed_date
FROM lists l JOIN next_dates n ON n.phenotype_id = l.phenotype_id AND n.person_id = l.person_id AND n.event_date = l.dates[1]
