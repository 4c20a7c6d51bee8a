-- Current condition records with a standard Condition concept.
SELECT condition_occurrence_id, person_id, condition_concept_id, condition_start_date FROM std_cond
