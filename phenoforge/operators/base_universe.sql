-- Persons eligible for any phenotype.
SELECT person_id, sex_at_birth, ancestry FROM base
