-- Transitive closure of valid 'Is a' links with shortest and longest path lengths.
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
)
GROUP BY 1, 2
