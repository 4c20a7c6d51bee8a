-- Persons of the base universe for whom each of four rules holds.
, flags AS (
  SELECT p.phenotype_id, p.person_id,
         coalesce(bool_or(h.role = 'case' AND h.domain = 'Condition'), false) AS cc,
         coalesce(bool_or(h.role = 'case' AND h.domain = 'Procedure'), false) AS cp,
         coalesce(bool_or(h.role = 'case.excl' AND h.domain = 'Condition'), false) AS xc,
         coalesce(bool_or(h.role = 'ctrl.excl' AND h.domain = 'Condition'), false) AS kc,
         coalesce(bool_or(h.role = 'universe' AND h.domain = 'Condition'), false) AS uc,
         coalesce(bool_or(h.role = 'universe' AND h.domain = 'Procedure'), false) AS up
  FROM all_pairs p LEFT JOIN hits h ON h.phenotype_id = p.phenotype_id AND h.person_id = p.person_id
  GROUP BY 1, 2
)
SELECT 1 AS rule_no, phenotype_id, count(*) FILTER (cc AND cp) AS n_persons FROM flags GROUP BY 2
UNION ALL SELECT 2, phenotype_id, count(*) FILTER (cc OR (cp AND NOT xc)) FROM flags GROUP BY 2
UNION ALL SELECT 3, phenotype_id, count(*) FILTER (cc AND NOT xc AND NOT kc) FROM flags GROUP BY 2
UNION ALL SELECT 4, phenotype_id, count(*) FILTER (NOT cc AND NOT cp AND (uc OR (NOT up AND NOT kc))) FROM flags GROUP BY 2
