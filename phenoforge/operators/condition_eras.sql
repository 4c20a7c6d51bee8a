-- Runs of records of one person and concept with gaps of at most 30 days.
, lasting AS (
  SELECT person_id, condition_concept_id, condition_start_date AS s, condition_occurrence_id AS id,
         greatest(condition_start_date, coalesce(condition_end_date, condition_start_date)) AS e
  FROM ranked_cond r
  WHERE rn = 1 AND person_id IS NOT NULL AND condition_start_date IS NOT NULL
    AND condition_occurrence_id IN (SELECT condition_occurrence_id FROM std_cond)
),
opened AS (
  SELECT *, coalesce(datediff('day', max(e) OVER (PARTITION BY person_id, condition_concept_id ORDER BY s, id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s) > 30, true) AS opens
  FROM lasting
),
eras AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY person_id, condition_concept_id ORDER BY s, id ROWS UNBOUNDED PRECEDING) AS era FROM opened
)
SELECT person_id, condition_concept_id, min(s) AS era_start_date, max(e) AS era_end_date, count(*) AS n_records
FROM eras GROUP BY person_id, condition_concept_id, era
