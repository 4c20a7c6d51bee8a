"""Visits from feeds that land in many files. All records are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

from phenoforge.schemas import RAW_SCHEMAS
from phenoforge.streaming import feeds, visits

START = dt.datetime(2020, 1, 1)
TABLES = {"condition_occurrence": "condition_start_date", "procedure_occurrence": "procedure_date"}


def row(table: str, loaded: dt.datetime, **values) -> tuple:
    values |= {table.replace("occurrence", "concept_id"): 1, "etl_load_time": loaded}
    return tuple(values.get(f.name) for f in RAW_SCHEMAS[table])


def summed(versions: dict) -> set[tuple]:
    """The visits of the newest versions: ``{(table, id): (visit, person, date)}``."""
    found = {}
    for (table, _), (visit, person, day) in versions.items():
        if visit is not None and person is not None:
            found.setdefault((visit, person), []).append((table, day))
    out = set()
    for key, records in found.items():
        days = [d for _, d in records if d]
        n = sum(t == "condition_occurrence" for t, _ in records)
        out.add((*key, n, len(records) - n, min(days, default=None), max(days, default=None)))
    return out


def test_corrections_reach_visits_that_left_the_state(spark, scratch):
    rng = random.Random(8)
    versions, root = {}, os.path.join(scratch, "out")
    states = []
    for month in range(10):
        loads = {table: [] for table in TABLES}
        for k in range(40):
            for table, date in TABLES.items():
                # Most rows are new records; some correct a record of any earlier month.
                number = rng.randrange(40 * month) if month and k % 8 == 0 else 40 * month + k
                new = (rng.choice([None, *range(number // 3, number // 3 + 3)]), rng.choice([None, 1, 2, 2]), rng.choice([None, START.date() + dt.timedelta(number)]))
                loaded = START + dt.timedelta(days=30 * month, minutes=k)
                versions[table, number] = new
                fields = {table + "_id": number, "visit_occurrence_id": new[0], "person_id": new[1], date: new[2]}
                loads[table] += [row(table, loaded, **fields)] * rng.choice([1, 1, 2])
        for table, rows in loads.items():
            rng.shuffle(rows)
            spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(scratch, table, f"load={month}"))
        if month % 3 != 1:  # now and then, two loads wait for the stream
            query = visits.start_visit_records(*(feeds.read_feed(spark, os.path.join(scratch, t), t, 1) for t in TABLES), root, compact_every=4)
            query.awaitTermination()
            states.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
            found = visits.visit_summaries(spark, root).collect()
            assert set(map(tuple, found)) == summed(versions) and len(found) == len(summed(versions))
    assert len(versions) > 700 and max(states) < 400, states
