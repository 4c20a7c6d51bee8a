-- Labelled persons with sex, age at consent, ancestry and principal components.
SELECT s.phenotype_id, s.person_id, s.status, p.sex_at_birth, p.age_at_consent, s.ancestry, pc.pca_features
FROM status_full s
JOIN cb_search_person p ON p.person_id = s.person_id
LEFT JOIN (
  SELECT research_id AS person_id,
         CASE WHEN count(DISTINCT pca_features) = 1 THEN min(pca_features) END AS pca_features
  FROM ancestry_preds GROUP BY 1
) pc ON pc.person_id = s.person_id
WHERE s.status IS NOT NULL
