-- Counts per ancestry and in total: the fewest smallest counts are hidden that protect every small one.
, counts AS (
  SELECT phenotype_id, ancestry, count(*) FILTER (status = 1) AS ncases, count(*) FILTER (status = 0) AS ncontrols
  FROM status_full WHERE status IS NOT NULL GROUP BY 1, 2
),
long_counts AS (
  UNPIVOT counts ON ncases, ncontrols INTO NAME measure VALUE n
),
ordered AS (
  SELECT *, row_number() OVER w AS place, sum(n) OVER w AS so_far, count(*) FILTER (n < 20) OVER (PARTITION BY phenotype_id, measure) AS n_small,
         count(*) OVER (PARTITION BY phenotype_id, measure) AS n_all
  FROM long_counts WINDOW w AS (PARTITION BY phenotype_id, measure ORDER BY n, ancestry ROWS UNBOUNDED PRECEDING)
),
last_hidden AS (
  SELECT phenotype_id, measure,
         CASE WHEN any_value(n_small) = 0 THEN 0
              ELSE coalesce(min(place) FILTER (place >= greatest(2, n_small) AND so_far >= 20), any_value(n_all)) END AS upto
  FROM ordered GROUP BY 1, 2
),
texts AS (
  SELECT o.phenotype_id, o.ancestry, o.measure, CASE WHEN place <= upto THEN '*' ELSE CAST(n AS VARCHAR) END AS shown
  FROM ordered o JOIN last_hidden h ON h.phenotype_id = o.phenotype_id AND h.measure = o.measure
  UNION ALL
  SELECT phenotype_id, NULL, measure, CASE WHEN sum(n) < 20 THEN '*' ELSE CAST(sum(n) AS VARCHAR) END FROM long_counts GROUP BY phenotype_id, measure
)
SELECT phenotype_id, ancestry, max(shown) FILTER (measure = 'ncases') AS ncases, max(shown) FILTER (measure = 'ncontrols') AS ncontrols
FROM texts GROUP BY 1, 2
