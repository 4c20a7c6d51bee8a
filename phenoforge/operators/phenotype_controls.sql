-- Controls: control candidates without a control exclusion.
SELECT phenotype_id, person_id FROM controls
