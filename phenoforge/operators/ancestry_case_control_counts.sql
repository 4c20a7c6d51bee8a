-- Cases and controls per definition and ancestry, counts below 20 masked.
SELECT ordinal, phenotype_id, ancestry,
       CASE WHEN ncases < 20 THEN '<20' ELSE CAST(ncases AS VARCHAR) END AS ncases,
       CASE WHEN ncontrols < 20 THEN '<20' ELSE CAST(ncontrols AS VARCHAR) END AS ncontrols
FROM (
  SELECT ordinal, phenotype_id, ancestry, count(*) FILTER (WHERE status = 1) AS ncases,
         count(*) FILTER (WHERE status = 0) AS ncontrols
  FROM status_full WHERE status IS NOT NULL GROUP BY 1, 2, 3
)
