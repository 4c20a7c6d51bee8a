-- Seeds plus their descendants in the same domain.
SELECT phenotype_id, role, domain, concept_id FROM concept_sets
