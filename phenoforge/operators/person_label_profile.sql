-- Per base person: definitions labelling them case, control or neither.
SELECT person_id, CAST(count(*) FILTER (WHERE status = 1) AS INTEGER) AS n_case,
       CAST(count(*) FILTER (WHERE status = 0) AS INTEGER) AS n_control,
       CAST(count(*) FILTER (WHERE status IS NULL) AS INTEGER) AS n_null
FROM status GROUP BY person_id
