-- Dated curated events inside each role's expanded concept set.
SELECT phenotype_id, role, domain, person_id, concept_id, event_date FROM matches
