-- Universe, case, control and unlabelled counts per definition.
SELECT d.ordinal, d.phenotype_id, (SELECT count(*) FROM base) AS n_base,
       (SELECT count(*) FROM universe u WHERE u.phenotype_id = d.phenotype_id) AS n_universe,
       (SELECT count(*) FROM cases c WHERE c.phenotype_id = d.phenotype_id) AS n_cases,
       (SELECT count(*) FROM controls k WHERE k.phenotype_id = d.phenotype_id) AS n_controls,
       (SELECT count(*) FROM base) - (SELECT count(*) FROM cases c WHERE c.phenotype_id = d.phenotype_id)
         - (SELECT count(*) FROM controls k WHERE k.phenotype_id = d.phenotype_id) AS n_unlabelled
FROM defs d
