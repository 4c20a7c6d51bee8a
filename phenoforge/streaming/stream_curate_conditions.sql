-- Final content of the streamed curated condition table: the batch curated table.
SELECT condition_occurrence_id, person_id, condition_concept_id, condition_start_date FROM std_cond
