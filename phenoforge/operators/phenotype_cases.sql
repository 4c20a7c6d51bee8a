-- Cases: candidates within the age limits without a case exclusion.
SELECT c.phenotype_id, c.person_id, a.age
FROM cases c JOIN case_age a ON a.phenotype_id = c.phenotype_id AND a.person_id = c.person_id
