-- Final content of the streamed curated procedure table: the batch curated table.
SELECT procedure_occurrence_id, person_id, procedure_concept_id, procedure_date FROM std_proc
