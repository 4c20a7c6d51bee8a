-- Persons remaining after each eligibility criterion in turn.
SELECT 1 AS step, 'all' AS criterion, count(*) AS n_persons FROM demo
UNION ALL SELECT 2, 'sex_at_birth', count(*) FROM demo WHERE sex_at_birth IN ('Male', 'Female')
UNION ALL SELECT 3, 'whole_genome', count(*) FROM demo WHERE sex_at_birth IN ('Male', 'Female') AND has_srwgs = 1
UNION ALL SELECT 4, 'ehr_data', count(*) FROM demo
  WHERE sex_at_birth IN ('Male', 'Female') AND has_srwgs = 1 AND has_ehr_data = 1
UNION ALL SELECT 5, 'ancestry', count(*) FROM base
