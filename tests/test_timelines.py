"""Timeline rules on made-up events, against plain Python and on their border cases."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from bisect import bisect_right

from pyspark.sql import functions as F

from phenoforge.operators import timelines

START = dt.date(2020, 1, 1)
EVENT = "domain string, occurrence_id long, person_id long, concept_id long, event_date date"


def day(n: int | None) -> dt.date | None:
    return None if n is None else START + dt.timedelta(days=n)


def events(spark, rows, domain="Condition"):
    """``rows`` are (person, concept, day number)."""
    return spark.createDataFrame([(domain, k, p, c, day(d)) for k, (p, c, d) in enumerate(rows)], EVENT)


def test_interval_borders_and_all_distances(spark):
    rng = random.Random(1)
    diagnoses = {(p, rng.randrange(400)) for p in range(30) for _ in range(4)}
    procedures = [(p, 7 + rng.randrange(3), rng.randrange(400)) for p in range(30) for _ in range(12)]
    for offset in (-91, -90, -1, 0, 1, 90, 91):  # one person each, around day 500
        diagnoses.add((100 + offset, 500))
        procedures += [(100 + offset, 1000 + offset, 500 + offset)] * 2
    cases = spark.createDataFrame([("P", p) for p in {p for p, _ in diagnoses}], "phenotype_id string, person_id long")
    days = spark.createDataFrame([("P", "Condition", p, day(d)) for p, d in diagnoses], "phenotype_id string, domain string, person_id long, event_date date")
    found = timelines.procedures_around_diagnosis(cases, days, events(spark, procedures), days=90).collect()
    expected = {}
    for (p, concept, d), (q, e) in itertools.product(procedures, diagnoses):
        if p == q and abs(d - e) <= 90:
            expected.setdefault(concept, (set(), set(), set()))[0 if d > e else 1 if d < e else 2].add(p)
    assert {r.procedure_concept_id: (r.n_after, r.n_before, r.n_same_day) for r in found} == {c: tuple(map(len, s)) for c, s in expected.items()}
    assert 1091 not in expected and expected[1090][0] and expected[910][1]


def most_spaced(days: list[int], gap: int) -> int:
    """The longest choice, by trying every subset."""
    return max(n for n in range(1, len(days) + 1) for c in itertools.combinations(sorted(days), n) if all(b - a >= gap for a, b in zip(c, c[1:])))


def test_spaced_repeats_equal_the_best_choice(spark):
    rng = random.Random(2)
    persons = {0: [0, 20, 40, 60], 1: [0, 30, 60], 2: [5], 3: [0, 29], **{p: rng.sample(range(200), rng.randint(1, 9)) for p in range(4, 40)}}
    cases = spark.createDataFrame([("P", p) for p in persons], "phenotype_id string, person_id long")
    rows = [("P", domain, p, day(d)) for p, days in persons.items() for d in days for domain in ("Condition", "Procedure")]
    found = timelines.repeat_confirmed_cases(cases, spark.createDataFrame(rows, "phenotype_id string, domain string, person_id long, event_date date")).collect()
    assert len(found) == len(persons)
    for r in found:
        days = sorted(set(persons[r.person_id]))
        assert (r.n_dates, r.n_spaced) == (len(days), most_spaced(days, 30))
        assert r.confirmed_date == day(next((d for d in days if d >= days[0] + 30), None))


def test_last_condition_with_gaps_ties_and_nothing_before(spark):
    rng = random.Random(3)
    conditions = [(1, 50, 10), (1, 51, 10), (1, 52, 30), (2, 50, None), *((9, k, rng.randrange(3000)) for k in range(3000))]
    procedures = [(1, 7, 9), (1, 7, 10), (1, 7, 29), (1, 7, 29), (1, 7, 30), (2, 7, 5), (3, 7, 5), (1, 7, None), *((9, 7, rng.randrange(3000)) for _ in range(500))]
    found = timelines.procedure_indications(events(spark, procedures, "Procedure"), events(spark, conditions)).collect()
    latest = {}
    for k, (p, concept, d) in enumerate(conditions):
        if d is not None:
            latest.setdefault(p, []).append((d, k, concept))
    for known in latest.values():
        known.sort()
    assert len(found) == len(procedures) - 1
    for r in found:
        p, _, d = procedures[r.procedure_occurrence_id]
        known = latest.get(p, [])
        at = bisect_right(known, (d, len(conditions)))
        expected = (known[at - 1][1], known[at - 1][2], d - known[at - 1][0]) if at else (None, None, None)
        assert (r.condition_occurrence_id, r.condition_concept_id, r.days_since) == expected


def test_eras_of_a_person_with_very_many_records(spark):
    rng = random.Random(4)
    records = [(1, 5, s, s + rng.choice([0, 0, 3, 80])) for s in (rng.randrange(20_000) for _ in range(3000))]
    # An end on 1 March joins a start on 31 March, but not one on 1 April; an end before the start is ignored.
    march = (dt.date(2021, 3, 1) - START).days
    records += [(2, 5, march, None), (2, 5, march + 30, march), (3, 5, march, march), (3, 5, march + 31, None), (3, 6, march, None), (3, 5, None, None)]
    rows = [("Condition", k, p, c, day(s), day(e)) for k, (p, c, s, e) in enumerate(records)]
    found = timelines.condition_eras(spark.createDataFrame(rows, EVENT + ", condition_end_date date")).collect()
    expected = []
    for p, c, s, e in sorted((r for r in records if r[2] is not None), key=lambda r: r[:3]):
        e = max(s, e) if e is not None else s
        if expected and expected[-1][:2] == [p, c] and s - expected[-1][3] <= 30:
            expected[-1][3:] = [max(expected[-1][3], e), expected[-1][4] + 1]
        else:
            expected.append([p, c, s, e, 1])
    assert sorted(map(list, found)) == [[p, c, day(s), day(e), n] for p, c, s, e, n in expected]
    assert sum(r.n_records for r in found) == len(records) - 1


def test_no_events_give_no_rows(spark):
    none = events(spark, [])
    assert timelines.procedure_indications(none, none).count() == 0
    assert timelines.condition_eras(none.withColumn("condition_end_date", F.col("event_date"))).count() == 0
