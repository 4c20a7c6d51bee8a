-- Crosswalk rows on invalidated mappings, with the current condition records citing the code.
SELECT x.icd_concept_id, x.icd_code, x.icd_vocabulary, x.omop_concept_id, x.invalid_reason, x.valid_end_date,
       (SELECT count(*) FROM cur_cond c WHERE c.condition_source_concept_id = x.icd_concept_id) AS n_records
FROM xwalk x WHERE x.invalid_reason IS NOT NULL
