-- Definition ICD codes without a standard condition target, with the reason.
SELECT l.phenotype_id, l.role, l.icd_code,
       CASE WHEN EXISTS (SELECT 1 FROM concept k WHERE k.vocabulary_id IN ('ICD9CM', 'ICD10CM') AND k.concept_code = l.icd_code)
              THEN 'no_standard_condition_target'
            WHEN EXISTS (SELECT 1 FROM concept k WHERE k.vocabulary_id IN ('ICD9CM', 'ICD10CM') AND lower(k.concept_code) = lower(l.icd_code))
              THEN 'case_mismatch'
            ELSE 'unknown_code' END AS reason
FROM (SELECT phenotype_id, role, icd_code FROM icd_listed
      EXCEPT SELECT phenotype_id, role, icd_code FROM mapped) l
