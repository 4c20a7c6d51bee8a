-- One ancestry label per person, null when missing or conflicting.
SELECT person_id, ancestry_pred, conflicting, n_rows FROM ancestry
