-- Condition concepts with at least one percent of current condition records (exact counts).
SELECT condition_concept_id, n AS n_records_est FROM (
  SELECT condition_concept_id, count(*) AS n, sum(count(*)) OVER () AS total FROM cur_cond GROUP BY 1
) WHERE n >= 0.01 * total
