-- Curated views, definitions and cohorts over the raw tables, written as plain set algebra.
-- Each query file of this folder is appended to this WITH chain; together they restate what the
-- operators compute, independently of the DataFrame plans.
WITH
ranked_cond AS (
  SELECT *, row_number() OVER (PARTITION BY condition_occurrence_id ORDER BY etl_load_time DESC) AS rn
  FROM condition_occurrence
),
cur_cond AS (
  SELECT condition_occurrence_id, person_id, condition_concept_id, condition_start_date, etl_load_time,
         condition_source_value, condition_source_concept_id
  FROM ranked_cond WHERE rn = 1
),
ranked_proc AS (
  SELECT *, row_number() OVER (PARTITION BY procedure_occurrence_id ORDER BY etl_load_time DESC) AS rn
  FROM procedure_occurrence
),
cur_proc AS (
  SELECT procedure_occurrence_id, person_id, procedure_concept_id, procedure_date, etl_load_time
  FROM ranked_proc WHERE rn = 1
),
std_cond AS (
  SELECT * FROM cur_cond
  WHERE condition_concept_id IN (SELECT concept_id FROM concept WHERE domain_id = 'Condition' AND standard_concept = 'S')
),
std_proc AS (
  SELECT * FROM cur_proc
  WHERE procedure_concept_id IN (SELECT concept_id FROM concept WHERE domain_id = 'Procedure' AND standard_concept = 'S')
),
current_events AS (
  SELECT 'Condition' AS domain, condition_occurrence_id AS occurrence_id, person_id,
         condition_concept_id AS concept_id, condition_start_date AS event_date, etl_load_time
  FROM cur_cond
  UNION ALL
  SELECT 'Procedure', procedure_occurrence_id, person_id, procedure_concept_id, procedure_date, etl_load_time
  FROM cur_proc
),
curated AS (
  SELECT 'Condition' AS domain, condition_occurrence_id AS occurrence_id, person_id,
         condition_concept_id AS concept_id, condition_start_date AS event_date
  FROM std_cond
  UNION ALL
  SELECT 'Procedure', procedure_occurrence_id, person_id, procedure_concept_id, procedure_date
  FROM std_proc
),
dated_events AS (
  SELECT * FROM curated WHERE person_id IS NOT NULL AND event_date IS NOT NULL
),
cond_desc AS (
  SELECT ca.ancestor_concept_id, ca.descendant_concept_id, d.concept_name AS descendant_name
  FROM concept_ancestor ca
  JOIN concept a ON a.concept_id = ca.ancestor_concept_id AND a.domain_id = 'Condition' AND a.standard_concept = 'S'
  JOIN concept d ON d.concept_id = ca.descendant_concept_id AND d.domain_id = 'Condition' AND d.standard_concept = 'S'
),
proc_desc AS (
  SELECT ca.ancestor_concept_id, ca.descendant_concept_id, d.concept_name AS descendant_name
  FROM concept_ancestor ca
  JOIN concept a ON a.concept_id = ca.ancestor_concept_id AND a.domain_id = 'Procedure' AND a.standard_concept = 'S'
  JOIN concept d ON d.concept_id = ca.descendant_concept_id AND d.domain_id = 'Procedure' AND d.standard_concept = 'S'
),
xwalk AS (
  SELECT s.concept_id AS icd_concept_id, s.concept_code AS icd_code, s.concept_name AS icd_name,
         s.vocabulary_id AS icd_vocabulary, t.concept_id AS omop_concept_id, t.vocabulary_id AS source_vocabulary,
         t.concept_code AS source_code, t.concept_name AS source_name,
         r.invalid_reason, r.valid_end_date
  FROM concept_relationship r
  JOIN concept s ON s.concept_id = r.concept_id_1 AND s.vocabulary_id IN ('ICD9CM', 'ICD10CM')
  JOIN concept t ON t.concept_id = r.concept_id_2 AND t.domain_id = 'Condition' AND t.standard_concept = 'S'
  WHERE r.relationship_id = 'Maps to'
),
anc_rows AS (
  SELECT research_id AS person_id,
         CASE WHEN ancestry_pred IS NULL OR ancestry_pred IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')
              THEN NULL ELSE ancestry_pred END AS label
  FROM ancestry_preds
),
ancestry AS (
  SELECT person_id,
         CASE WHEN count(DISTINCT label) = 1 THEN min(label) END AS ancestry_pred,
         count(DISTINCT label) > 1 AS conflicting,
         CAST(count(*) AS INTEGER) AS n_rows
  FROM anc_rows GROUP BY person_id
),
demo AS (
  SELECT p.person_id, p.has_whole_genome_variant AS has_srwgs, p.has_ehr_data, p.dob, p.age_at_consent,
         p.sex_at_birth, a.ancestry_pred
  FROM cb_search_person p LEFT JOIN ancestry a ON a.person_id = p.person_id
),
base AS (
  SELECT person_id, sex_at_birth, ancestry_pred AS ancestry, dob FROM demo
  WHERE sex_at_birth IN ('Male', 'Female') AND has_srwgs = 1 AND has_ehr_data = 1 AND ancestry_pred IS NOT NULL
),
defs AS (
  SELECT line_no AS ordinal,
         json_extract_string(line, '$.phenotype_id') AS phenotype_id,
         json_extract_string(line, '$.phenotype_name') AS phenotype_name,
         coalesce(TRY_CAST(json_extract(line, '$."universe.cond"') AS BIGINT[]), []) AS universe_cond,
         coalesce(TRY_CAST(json_extract(line, '$."universe.cond.icd"') AS VARCHAR[]), []) AS universe_cond_icd,
         coalesce(TRY_CAST(json_extract(line, '$."universe.proc"') AS BIGINT[]), []) AS universe_proc,
         coalesce(TRY_CAST(json_extract(line, '$."universe.excl.cond"') AS BIGINT[]), []) AS universe_excl_cond,
         coalesce(TRY_CAST(json_extract(line, '$."universe.excl.cond.icd"') AS VARCHAR[]), []) AS universe_excl_cond_icd,
         coalesce(TRY_CAST(json_extract(line, '$."universe.excl.proc"') AS BIGINT[]), []) AS universe_excl_proc,
         coalesce(TRY_CAST(json_extract(line, '$."case.cond"') AS BIGINT[]), []) AS case_cond,
         coalesce(TRY_CAST(json_extract(line, '$."case.cond.icd"') AS VARCHAR[]), []) AS case_cond_icd,
         coalesce(TRY_CAST(json_extract(line, '$."case.proc"') AS BIGINT[]), []) AS case_proc,
         coalesce(TRY_CAST(json_extract(line, '$."case.excl.cond"') AS BIGINT[]), []) AS case_excl_cond,
         coalesce(TRY_CAST(json_extract(line, '$."case.excl.cond.icd"') AS VARCHAR[]), []) AS case_excl_cond_icd,
         coalesce(TRY_CAST(json_extract(line, '$."case.excl.proc"') AS BIGINT[]), []) AS case_excl_proc,
         coalesce(TRY_CAST(json_extract(line, '$."ctrl.excl.cond"') AS BIGINT[]), []) AS ctrl_excl_cond,
         coalesce(TRY_CAST(json_extract(line, '$."ctrl.excl.cond.icd"') AS VARCHAR[]), []) AS ctrl_excl_cond_icd,
         coalesce(TRY_CAST(json_extract(line, '$."ctrl.excl.proc"') AS BIGINT[]), []) AS ctrl_excl_proc,
         TRY_CAST(json_extract_string(line, '$."case.min.age"') AS DOUBLE) AS case_min_age,
         TRY_CAST(json_extract_string(line, '$."case.max.age"') AS DOUBLE) AS case_max_age
  FROM phenotype_jsonl
  WHERE NOT regexp_matches(line, '^\s*$')
),
listed AS (
  SELECT phenotype_id, 'universe' AS role, 'Condition' AS domain, unnest(universe_cond) AS concept_id FROM defs
  UNION ALL SELECT phenotype_id, 'universe', 'Procedure', unnest(universe_proc) FROM defs
  UNION ALL SELECT phenotype_id, 'universe.excl', 'Condition', unnest(universe_excl_cond) FROM defs
  UNION ALL SELECT phenotype_id, 'universe.excl', 'Procedure', unnest(universe_excl_proc) FROM defs
  UNION ALL SELECT phenotype_id, 'case', 'Condition', unnest(case_cond) FROM defs
  UNION ALL SELECT phenotype_id, 'case', 'Procedure', unnest(case_proc) FROM defs
  UNION ALL SELECT phenotype_id, 'case.excl', 'Condition', unnest(case_excl_cond) FROM defs
  UNION ALL SELECT phenotype_id, 'case.excl', 'Procedure', unnest(case_excl_proc) FROM defs
  UNION ALL SELECT phenotype_id, 'ctrl.excl', 'Condition', unnest(ctrl_excl_cond) FROM defs
  UNION ALL SELECT phenotype_id, 'ctrl.excl', 'Procedure', unnest(ctrl_excl_proc) FROM defs
),
icd_listed AS (
  SELECT DISTINCT phenotype_id, role, regexp_replace(code, '^\s+|\s+$', '', 'g') AS icd_code FROM (
    SELECT phenotype_id, 'universe' AS role, unnest(universe_cond_icd) AS code FROM defs
    UNION ALL SELECT phenotype_id, 'universe.excl', unnest(universe_excl_cond_icd) FROM defs
    UNION ALL SELECT phenotype_id, 'case', unnest(case_cond_icd) FROM defs
    UNION ALL SELECT phenotype_id, 'case.excl', unnest(case_excl_cond_icd) FROM defs
    UNION ALL SELECT phenotype_id, 'ctrl.excl', unnest(ctrl_excl_cond_icd) FROM defs
  ) WHERE code IS NOT NULL
),
mapped AS (
  SELECT DISTINCT l.phenotype_id, l.role, l.icd_code, x.omop_concept_id
  FROM icd_listed l JOIN xwalk x ON x.icd_code = l.icd_code
),
seeds AS (
  SELECT phenotype_id, role, domain, concept_id FROM listed WHERE concept_id IS NOT NULL
  UNION
  SELECT phenotype_id, role, 'Condition', omop_concept_id FROM mapped
),
hier AS (
  SELECT 'Condition' AS domain, ancestor_concept_id, descendant_concept_id FROM cond_desc
  UNION ALL
  SELECT 'Procedure', ancestor_concept_id, descendant_concept_id FROM proc_desc
),
concept_sets AS (
  SELECT phenotype_id, role, domain, concept_id FROM seeds
  UNION
  SELECT s.phenotype_id, s.role, s.domain, h.descendant_concept_id
  FROM seeds s JOIN hier h ON h.domain = s.domain AND h.ancestor_concept_id = s.concept_id
),
matches AS (
  SELECT DISTINCT s.phenotype_id, s.role, s.domain, e.person_id, e.concept_id, e.event_date
  FROM dated_events e JOIN concept_sets s ON s.domain = e.domain AND s.concept_id = e.concept_id
),
hits AS (
  SELECT DISTINCT phenotype_id, role, domain, person_id FROM matches
),
all_pairs AS (
  SELECT d.phenotype_id, b.person_id FROM defs d CROSS JOIN base b
),
lacks_uni_cond AS (
  SELECT s.phenotype_id, b.person_id
  FROM (SELECT DISTINCT phenotype_id FROM seeds WHERE role = 'universe' AND domain = 'Condition') s CROSS JOIN base b
  EXCEPT
  SELECT phenotype_id, person_id FROM hits WHERE role = 'universe' AND domain = 'Condition'
),
lacks_uni_proc AS (
  SELECT s.phenotype_id, b.person_id
  FROM (SELECT DISTINCT phenotype_id FROM seeds WHERE role = 'universe' AND domain = 'Procedure') s CROSS JOIN base b
  EXCEPT
  SELECT phenotype_id, person_id FROM hits WHERE role = 'universe' AND domain = 'Procedure'
),
included AS (
  SELECT * FROM all_pairs EXCEPT SELECT * FROM lacks_uni_cond EXCEPT SELECT * FROM lacks_uni_proc
),
universe AS (
  SELECT * FROM included
  EXCEPT SELECT phenotype_id, person_id FROM hits WHERE role = 'universe.excl'
),
case_cand AS (
  SELECT * FROM universe
  INTERSECT SELECT phenotype_id, person_id FROM hits WHERE role = 'case'
),
first_case AS (
  SELECT phenotype_id, person_id, min(event_date) AS first_case_date FROM matches WHERE role = 'case' GROUP BY 1, 2
),
case_age AS (
  SELECT c.phenotype_id, c.person_id, f.first_case_date,
         datediff('day', b.dob, f.first_case_date) / 365.25 AS age
  FROM case_cand c
  JOIN first_case f ON f.phenotype_id = c.phenotype_id AND f.person_id = c.person_id
  JOIN base b ON b.person_id = c.person_id
),
age_passed AS (
  SELECT a.phenotype_id, a.person_id FROM case_age a JOIN defs d ON d.phenotype_id = a.phenotype_id
  WHERE a.age IS NOT NULL AND a.age >= coalesce(d.case_min_age, 0.0)
    AND a.age <= coalesce(d.case_max_age, CAST('infinity' AS DOUBLE))
),
cases AS (
  SELECT * FROM age_passed
  EXCEPT SELECT phenotype_id, person_id FROM hits WHERE role = 'case.excl'
),
ctrl_cand AS (
  SELECT * FROM universe EXCEPT SELECT * FROM case_cand
),
controls AS (
  SELECT * FROM ctrl_cand
  EXCEPT SELECT phenotype_id, person_id FROM hits WHERE role = 'ctrl.excl'
),
status AS (
  SELECT p.phenotype_id, p.person_id,
         CAST(CASE WHEN c.person_id IS NOT NULL THEN 1 WHEN k.person_id IS NOT NULL THEN 0 END AS INTEGER) AS status
  FROM all_pairs p
  LEFT JOIN cases c ON c.phenotype_id = p.phenotype_id AND c.person_id = p.person_id
  LEFT JOIN controls k ON k.phenotype_id = p.phenotype_id AND k.person_id = p.person_id
),
status_full AS (
  SELECT d.ordinal, s.phenotype_id, s.person_id, b.ancestry, b.sex_at_birth, s.status
  FROM status s JOIN defs d ON d.phenotype_id = s.phenotype_id JOIN base b ON b.person_id = s.person_id
)
