-- Agreement between typed source codes and mapped concepts of current condition records.
SELECT outcome, count(*) AS n_records FROM (
  SELECT CASE
    WHEN c.condition_source_value IS NULL THEN 'null'
    WHEN EXISTS (SELECT 1 FROM xwalk x WHERE x.icd_code = regexp_replace(c.condition_source_value, '^\s+|\s+$', '', 'g')
                 AND x.omop_concept_id = c.condition_concept_id) THEN 'match'
    WHEN EXISTS (SELECT 1 FROM xwalk x WHERE lower(x.icd_code) = lower(regexp_replace(c.condition_source_value, '^\s+|\s+$', '', 'g'))
                 AND x.omop_concept_id = c.condition_concept_id) THEN 'case_only'
    WHEN EXISTS (SELECT 1 FROM concept k WHERE k.vocabulary_id IN ('ICD9CM', 'ICD10CM')
                 AND k.concept_code = regexp_replace(c.condition_source_value, '^\s+|\s+$', '', 'g')) THEN 'other_target'
    ELSE 'not_a_code' END AS outcome
  FROM cur_cond c
) GROUP BY 1
