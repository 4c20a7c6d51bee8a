-- ICD codes in both vocabularies or with several standard targets.
SELECT icd_code, list_sort(list(DISTINCT icd_vocabulary)) AS vocabularies,
       CAST(count(DISTINCT omop_concept_id) AS INTEGER) AS n_targets, list_sort(list(DISTINCT omop_concept_id)) AS targets
FROM xwalk GROUP BY icd_code
HAVING count(DISTINCT icd_vocabulary) > 1 OR count(DISTINCT omop_concept_id) > 1
