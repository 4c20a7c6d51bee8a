-- Cases and controls per definition and ancestry, unmasked.
SELECT phenotype_id, ancestry, count(*) FILTER (WHERE status = 1) AS ncases, count(*) FILTER (WHERE status = 0) AS ncontrols
FROM status_full WHERE status IS NOT NULL GROUP BY 1, 2
