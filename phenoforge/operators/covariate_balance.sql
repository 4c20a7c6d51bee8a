-- Means of every covariate among cases and controls, and their standardised difference.
, pca AS (
  SELECT research_id AS person_id, CASE WHEN count(DISTINCT pca_features) = 1 THEN min(pca_features) END AS pcs FROM ancestry_preds GROUP BY 1
),
covariates AS (
  SELECT b.person_id, 'age_at_consent' AS covariate, CAST(p.age_at_consent AS DOUBLE) AS x FROM base b JOIN cb_search_person p ON p.person_id = b.person_id
  UNION ALL SELECT person_id, 'male', CASE WHEN sex_at_birth = 'Male' THEN 1.0 ELSE 0.0 END FROM base
  UNION ALL SELECT b.person_id, 'pc' || i, p.pcs[i] FROM base b JOIN pca p ON p.person_id = b.person_id, range(1, 17) t(i)
),
names AS (SELECT DISTINCT covariate FROM (SELECT 'age_at_consent' AS covariate UNION ALL SELECT 'male' UNION ALL SELECT 'pc' || i FROM range(1, 17) t(i))),
summary AS (
  SELECT s.phenotype_id, v.covariate, count(*) FILTER (status = 1) AS n1, count(*) FILTER (status = 0) AS n0,
         avg(x) FILTER (status = 1) AS m1, avg(x) FILTER (status = 0) AS m0,
         var_samp(x) FILTER (status = 1) AS v1, var_samp(x) FILTER (status = 0) AS v0
  FROM status s JOIN covariates v ON v.person_id = s.person_id
  WHERE x IS NOT NULL AND isfinite(x) GROUP BY 1, 2
)
SELECT d.phenotype_id, n.covariate, coalesce(n1, 0) AS n_cases, coalesce(n0, 0) AS n_controls, m1 AS mean_cases, m0 AS mean_controls,
       CASE WHEN n1 > 1 AND n0 > 1 AND v1 + v0 > 1e-12 THEN (m1 - m0) / sqrt((v1 + v0) / 2) END AS std_diff
FROM defs d CROSS JOIN names n LEFT JOIN summary s ON s.phenotype_id = d.phenotype_id AND s.covariate = n.covariate
