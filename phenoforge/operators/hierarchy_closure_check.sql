-- Pairs on which the rebuilt closure and the supplied ancestor table disagree.
SELECT coalesce(r.ancestor_concept_id, g.ancestor_concept_id) AS ancestor_concept_id,
       coalesce(r.descendant_concept_id, g.descendant_concept_id) AS descendant_concept_id,
       CASE WHEN g.ancestor_concept_id IS NULL THEN 'missing'
            WHEN r.ancestor_concept_id IS NULL THEN 'extra'
            ELSE 'levels' END AS issue,
       r.min_levels_of_separation AS rebuilt_min, r.max_levels_of_separation AS rebuilt_max,
       CAST(g.min_levels_of_separation AS INTEGER) AS given_min, CAST(g.max_levels_of_separation AS INTEGER) AS given_max
FROM (
  SELECT anc AS ancestor_concept_id, descnt AS descendant_concept_id,
         CAST(min(k) AS INTEGER) AS min_levels_of_separation, CAST(max(k) AS INTEGER) AS max_levels_of_separation
  FROM (
    WITH RECURSIVE links AS (
      SELECT DISTINCT concept_id_1 AS child, concept_id_2 AS parent FROM concept_relationship
      WHERE relationship_id = 'Is a' AND invalid_reason IS NULL
    ),
    paths(anc, descnt, k) AS (
      SELECT c, c, 0 FROM (SELECT child AS c FROM links UNION SELECT parent FROM links)
      UNION
      SELECT l.parent, p.descnt, p.k + 1 FROM paths p JOIN links l ON l.child = p.anc
    )
    SELECT * FROM paths
  ) GROUP BY 1, 2
) r
FULL OUTER JOIN concept_ancestor g
  ON g.ancestor_concept_id = r.ancestor_concept_id AND g.descendant_concept_id = r.descendant_concept_id
WHERE g.ancestor_concept_id IS NULL OR r.ancestor_concept_id IS NULL
   OR r.min_levels_of_separation IS DISTINCT FROM g.min_levels_of_separation
   OR r.max_levels_of_separation IS DISTINCT FROM g.max_levels_of_separation
