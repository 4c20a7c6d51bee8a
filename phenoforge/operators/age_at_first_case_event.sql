-- Age at the first case event of each case candidate.
SELECT phenotype_id, person_id, first_case_date, age FROM case_age
