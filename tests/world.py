"""Tiny raw-table folders built by tests, one scenario per folder.

All persons, events, codes and definitions here are made up for the tests. Unless a scenario says
otherwise a person is eligible (Male, genome and EHR data, ancestry EUR) and born 1980-01-01.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from phenoforge.schemas import RAW_SCHEMAS

D = dt.date
T = dt.datetime(2020, 1, 1)
BORN = D(1980, 1, 1)

# Standard conditions 100, 101, 102, 200; standard procedure 300; ICD-10-CM code A01 (id 900)
# mapping to 100.
CONCEPTS = [
    (100, "c100", "Condition", "SNOMED", "Clinical Finding", "S", "100", None, None, None),
    (101, "c101", "Condition", "SNOMED", "Clinical Finding", "S", "101", None, None, None),
    (102, "c102", "Condition", "SNOMED", "Clinical Finding", "S", "102", None, None, None),
    (200, "c200", "Condition", "SNOMED", "Clinical Finding", "S", "200", None, None, None),
    (300, "p300", "Procedure", "SNOMED", "Procedure", "S", "300", None, None, None),
    (900, "icd A01", "Condition", "ICD10CM", "ICD10 code", None, "A01", None, None, None),
]
# Deliberately not transitively closed: 100 -> 101 -> 102 without 100 -> 102.
ANCESTORS = [(c, c, 0, 0) for c in (100, 101, 102, 200, 300)] + [(100, 101, 1, 1), (101, 102, 1, 1)]
RELATIONSHIPS = [(900, 100, "Maps to", None, None, None)]


def person(pid, dob=BORN, sex="Male", ancestry="EUR", srwgs=1, ehr=1):
    return {"pid": pid, "dob": dob, "sex": sex, "ancestry": ancestry, "srwgs": srwgs, "ehr": ehr}


def definition(pid="P", **lists):
    """A definition line; keyword names use underscores for the dots of the file keys."""
    body = {"phenotype_id": pid, "phenotype_name": f"name {pid}"}
    body.update({k.replace("_", "."): v for k, v in lists.items()})
    return body


def build(spark, root, persons, conditions=(), procedures=(), definitions=(), raw_lines=None):
    """Write a scenario's raw tables below ``root`` and return the folder."""
    folder = os.path.join(root, uuid.uuid4().hex[:10])

    def put(name, rows):
        spark.createDataFrame(list(rows), RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )

    put("concept", CONCEPTS)
    put("concept_ancestor", ANCESTORS)
    put("concept_relationship", RELATIONSHIPS)
    put(
        "cb_search_person",
        [(p["pid"], p["srwgs"], p["ehr"], 0, p["dob"], 40, p["sex"], None, None) for p in persons],
    )
    put("ancestry_preds", [(p["pid"], p["ancestry"], None, None) for p in persons])
    put(
        "condition_occurrence",
        [(n, pid, c, d, None, None, None, None, None, None, T) for n, (pid, c, d) in enumerate(conditions, 1)],
    )
    put(
        "procedure_occurrence",
        [(n, pid, c, d, None, None, None, None, None, None, T) for n, (pid, c, d) in enumerate(procedures, 1)],
    )
    lines = raw_lines if raw_lines is not None else [json.dumps(d) for d in definitions]
    put("phenotype_jsonl", [(n, line) for n, line in enumerate(lines, 1)])
    return folder
