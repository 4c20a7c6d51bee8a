-- The evaluation's long table: definition order, person, ancestry and status.
SELECT ordinal, phenotype_id, person_id, ancestry, status FROM status_full
