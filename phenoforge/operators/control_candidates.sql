-- Universe members without any case event.
SELECT phenotype_id, person_id FROM ctrl_cand
