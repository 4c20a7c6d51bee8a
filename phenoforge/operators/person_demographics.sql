-- Person demographics with the ancestry label.
SELECT person_id, has_srwgs, has_ehr_data, dob, age_at_consent, sex_at_birth, ancestry_pred FROM demo
