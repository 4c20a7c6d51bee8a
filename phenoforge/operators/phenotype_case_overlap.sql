-- Shared cases of every pair of definitions.
SELECT a.phenotype_id AS phenotype_a, b.phenotype_id AS phenotype_b, na.n AS n_a, nb.n AS n_b, count(*) AS n_both,
       count(*) / (na.n + nb.n - count(*)) AS jaccard
FROM cases a JOIN cases b ON a.person_id = b.person_id AND a.phenotype_id < b.phenotype_id
JOIN (SELECT phenotype_id, count(*) AS n FROM cases GROUP BY 1) na ON na.phenotype_id = a.phenotype_id
JOIN (SELECT phenotype_id, count(*) AS n FROM cases GROUP BY 1) nb ON nb.phenotype_id = b.phenotype_id
GROUP BY 1, 2, 3, 4
