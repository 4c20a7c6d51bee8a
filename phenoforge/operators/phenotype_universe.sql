-- Base persons kept by each definition's universe rules.
SELECT phenotype_id, person_id FROM universe
