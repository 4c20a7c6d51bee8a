-- Descendants and reached persons per curated ancestor.
SELECT a.domain, a.ancestor_concept_id AS concept_id, a.n_descendants,
       (SELECT count(DISTINCT e.person_id) FROM dated_events e
        WHERE e.domain = a.domain AND (e.concept_id = a.ancestor_concept_id OR e.concept_id IN (
          SELECT h.descendant_concept_id FROM hier h WHERE h.domain = a.domain AND h.ancestor_concept_id = a.ancestor_concept_id))
       ) AS n_persons
FROM (
  SELECT domain, ancestor_concept_id, count(*) FILTER (WHERE ancestor_concept_id <> descendant_concept_id) AS n_descendants
  FROM hier GROUP BY 1, 2
) a
