-- Status 1, 0 or null for every definition and base person.
SELECT phenotype_id, person_id, status FROM status
