-- ICD-9-CM / ICD-10-CM codes mapped to standard conditions.
SELECT icd_concept_id, icd_code, icd_name, icd_vocabulary, omop_concept_id, source_vocabulary, source_code, source_name
FROM xwalk
