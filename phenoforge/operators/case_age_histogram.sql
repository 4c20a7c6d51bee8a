-- Cases per five-year bin of age at the first case event.
SELECT c.phenotype_id, CAST(5 * floor(a.age / 5) AS INTEGER) AS bin_start, count(*) AS n_cases
FROM cases c JOIN case_age a ON a.phenotype_id = c.phenotype_id AND a.person_id = c.person_id
GROUP BY 1, 2
