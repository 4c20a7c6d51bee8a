-- Cases and controls per ICD category and ancestry: whoever has any of the category's conditions is no control.
, category_seeds AS (
  SELECT DISTINCT split_part(icd_code, '.', 1) AS category, omop_concept_id AS concept_id FROM xwalk
),
category_sets AS (
  SELECT category, concept_id FROM category_seeds
  UNION
  SELECT s.category, d.descendant_concept_id FROM category_seeds s JOIN cond_desc d ON d.ancestor_concept_id = s.concept_id
),
first_of_category AS (
  SELECT s.category, b.ancestry, b.person_id, b.dob, min(e.event_date) AS first_date
  FROM dated_events e JOIN category_sets s ON s.concept_id = e.concept_id JOIN base b ON b.person_id = e.person_id
  WHERE e.domain = 'Condition' GROUP BY ALL
),
with_event AS (
  SELECT category, ancestry, count(*) AS n, count(*) FILTER (first_date >= dob) AS n_cases FROM first_of_category GROUP BY 1, 2
),
sizes AS (SELECT ancestry, count(*) AS n_base FROM base GROUP BY 1)
SELECT c.category, s.ancestry, coalesce(w.n_cases, 0) AS n_cases, s.n_base - coalesce(w.n, 0) AS n_controls
FROM (SELECT DISTINCT category FROM category_seeds) c CROSS JOIN sizes s
LEFT JOIN with_event w ON w.category = c.category AND w.ancestry = s.ancestry
WHERE coalesce(w.n_cases, 0) + s.n_base - coalesce(w.n, 0) > 0
