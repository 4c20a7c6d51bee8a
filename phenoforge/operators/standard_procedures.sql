-- Current procedure records with a standard Procedure concept.
SELECT procedure_occurrence_id, person_id, procedure_concept_id, procedure_date FROM std_proc
