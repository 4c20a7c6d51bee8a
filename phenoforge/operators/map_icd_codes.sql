-- Standard conditions reached by each definition role's ICD codes.
SELECT phenotype_id, role, icd_code, omop_concept_id FROM mapped
