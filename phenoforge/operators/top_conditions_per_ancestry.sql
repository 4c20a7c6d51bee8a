-- Ten standard conditions recorded for the most eligible persons, per ancestry.
SELECT r.ancestry, CAST(r.rank AS INTEGER) AS rank, r.concept_id, c.concept_name, r.n_persons
FROM (
  SELECT ancestry, concept_id, n_persons,
         row_number() OVER (PARTITION BY ancestry ORDER BY n_persons DESC, concept_id) AS rank
  FROM (
    SELECT b.ancestry, e.concept_id, count(DISTINCT e.person_id) AS n_persons
    FROM dated_events e JOIN base b ON b.person_id = e.person_id
    WHERE e.domain = 'Condition'
    GROUP BY 1, 2
  )
) r LEFT JOIN concept c ON c.concept_id = r.concept_id
WHERE r.rank <= 10
