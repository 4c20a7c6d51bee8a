-- The usable sample of every phenotype in each ancestry, straight from the labels and the raw covariates.
, components AS (
  SELECT research_id AS person_id, CASE WHEN min(pca_features) = max(pca_features) THEN min(pca_features) END AS pcs FROM ancestry_preds GROUP BY 1
),
covariates AS (
  SELECT p.person_id, p.age_at_consent IS NOT NULL
         AND coalesce(len(list_filter(c.pcs[1:16], lambda x: x IS NOT NULL AND isfinite(x))), 0) = 16 AS complete
  FROM cb_search_person p LEFT JOIN components c ON c.person_id = p.person_id
)
SELECT s.ancestry, s.phenotype_id, count(*) FILTER (status = 1) AS n_cases, count(*) FILTER (status = 0) AS n_controls,
       count(*) FILTER (status IS NOT NULL AND complete) AS n_complete
FROM status_full s JOIN covariates c ON c.person_id = s.person_id
GROUP BY 1, 2 HAVING count(*) FILTER (status = 1) > 0 AND count(*) FILTER (status = 0) > 0
