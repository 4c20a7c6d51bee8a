-- Persons surviving each classification step per definition.
SELECT d.phenotype_id,
       (SELECT count(*) FROM base) AS n_base,
       (SELECT count(*) FROM included x WHERE x.phenotype_id = d.phenotype_id) AS n_included,
       (SELECT count(*) FROM universe x WHERE x.phenotype_id = d.phenotype_id) AS n_universe,
       (SELECT count(*) FROM case_cand x WHERE x.phenotype_id = d.phenotype_id) AS n_case_candidates,
       (SELECT count(*) FROM (SELECT phenotype_id, person_id FROM case_cand EXCEPT SELECT * FROM age_passed) x
          WHERE x.phenotype_id = d.phenotype_id) AS n_age_failed,
       (SELECT count(*) FROM (SELECT * FROM age_passed EXCEPT SELECT * FROM cases) x
          WHERE x.phenotype_id = d.phenotype_id) AS n_case_excluded,
       (SELECT count(*) FROM cases x WHERE x.phenotype_id = d.phenotype_id) AS n_cases,
       (SELECT count(*) FROM ctrl_cand x WHERE x.phenotype_id = d.phenotype_id) AS n_control_candidates,
       (SELECT count(*) FROM (SELECT * FROM ctrl_cand EXCEPT SELECT * FROM controls) x
          WHERE x.phenotype_id = d.phenotype_id) AS n_control_excluded,
       (SELECT count(*) FROM controls x WHERE x.phenotype_id = d.phenotype_id) AS n_controls
FROM defs d
