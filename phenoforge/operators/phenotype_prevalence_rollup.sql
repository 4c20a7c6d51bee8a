-- Cases, controls and case share by ancestry and sex with subtotals, per definition.
SELECT phenotype_id, ancestry, sex_at_birth, n_cases, n_controls, n_cases / (n_cases + n_controls) AS prevalence
FROM (
  SELECT phenotype_id, ancestry, sex_at_birth, count(*) FILTER (WHERE status = 1) AS n_cases,
         count(*) FILTER (WHERE status = 0) AS n_controls
  FROM status_full WHERE status IS NOT NULL
  GROUP BY GROUPING SETS ((phenotype_id, ancestry, sex_at_birth), (phenotype_id, ancestry),
                          (phenotype_id, sex_at_birth), (phenotype_id))
)
