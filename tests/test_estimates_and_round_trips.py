"""Queries without a SQL restatement, checked by brute force, error bounds, held-out accuracy or
round trips over the sf0.01 tables."""

from __future__ import annotations

import json
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from phenoforge.operators import cohort
from phenoforge.operators.definitions import normalize_definitions, read_definitions_file
from phenoforge.plans import jobs
from phenoforge.plans.workload import Workload


@pytest.fixture(scope="module")
def loc(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_case_age_quartiles_within_rank_tolerance(spark, loc):
    cases = cohort.phenotype_cases(Workload(spark, loc).classification)
    ages: dict[str, list[float]] = {}
    for r in cases.select("phenotype_id", "age").collect():
        ages.setdefault(r.phenotype_id, []).append(r.age)
    got = {r.phenotype_id: r for r in jobs.approx_case_age_quantiles(spark, loc).collect()}
    assert set(got) == set(ages)
    for pid, values in ages.items():
        values.sort()
        n = len(values)
        assert got[pid].n_cases == n
        slack = math.ceil(0.01 * n)
        for q, est in ((0.25, got[pid].q25), (0.5, got[pid].q50), (0.75, got[pid].q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (pid, q)


def test_distinct_person_estimates_within_five_percent(spark, loc):
    exact = {(r.domain, r.concept_id): r.n_persons for r in jobs.concept_usage_counts(spark, loc).collect()}
    est = {(r.domain, r.concept_id): r.n_persons_est for r in jobs.approx_distinct_persons_per_concept(spark, loc).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


@pytest.mark.parametrize("phrase", ["neoplasm", "  NEOPLASM ", "Disorder", ""])
def test_concept_search_matches_brute_force(spark, loc, phrase):
    concept = pq.read_table(os.path.join(loc, "concept.parquet"), columns=["concept_id", "concept_name"]).to_pylist()
    needle = phrase.strip().casefold()
    expected = {c["concept_id"] for c in concept if c["concept_name"] is not None and needle in c["concept_name"].strip().casefold()}
    got = jobs.concept_search_by_name(spark, loc, phrase)
    ids = [r.concept_id for r in got.select("concept_id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == expected


def test_descendant_counts_of_search_hits(spark, loc):
    pairs = pq.read_table(os.path.join(loc, "concept_ancestor.parquet")).to_pylist()
    below: dict[int, int] = {}
    for p in pairs:
        if p["ancestor_concept_id"] != p["descendant_concept_id"]:
            below[p["ancestor_concept_id"]] = below.get(p["ancestor_concept_id"], 0) + 1
    for r in jobs.concept_search_by_name(spark, loc, "disorder").collect():
        assert r.n_descendants == below.get(r.concept_id, 0)


def test_imputed_ancestry_held_out_accuracy(spark, data_dir):
    loc = os.path.join(data_dir, "sf0.1")
    out = jobs.impute_missing_ancestry(spark, loc)
    truth = jobs.read_ancestry(spark, loc).select("person_id", F.col("ancestry_pred").alias("truth"))
    held = out.where("held_out").join(truth, "person_id").collect()
    assert held
    assert sum(r.predicted == r.truth for r in held) / len(held) >= 0.9
    bounds = out.agg(F.min("confidence"), F.max("confidence")).collect()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def _status(df):
    return {(r.phenotype_id, r.person_id): r.status for r in df.collect()}


def test_status_changes_match_a_recomputation_on_truncated_feeds(spark, loc, scratch):
    times = sorted(
        t for t in pq.read_table(os.path.join(loc, "condition_occurrence.parquet"), columns=["etl_load_time"])
        .column(0).to_pylist() if t is not None
    )
    cut = times[len(times) // 2]
    before_dir = os.path.join(scratch, "before")
    os.makedirs(before_dir)
    for name in os.listdir(loc):
        src = os.path.join(loc, name)
        if name in ("condition_occurrence.parquet", "procedure_occurrence.parquet"):
            table = pq.read_table(src)
            keep = [t is not None and t < cut for t in table.column("etl_load_time").to_pylist()]
            pq.write_table(table.filter(pa.array(keep)), os.path.join(before_dir, name))
        else:
            os.symlink(src, os.path.join(before_dir, name))
    before = _status(jobs.phenotype_status(spark, before_dir))
    after = _status(jobs.phenotype_status(spark, loc))
    expected = {k: (before.get(k), v) for k, v in after.items() if before.get(k) != v}
    got = {(r.phenotype_id, r.person_id): (r.status_before, r.status_after) for r in jobs.status_changes_since_cut(spark, loc, cut).collect()}
    assert got == expected
    late = max(times).replace(year=max(times).year + 1)
    assert jobs.status_changes_since_cut(spark, loc, late).count() == 0


def test_snapshot_round_trip_and_rerun(spark, loc, scratch):
    out = os.path.join(scratch, "snap")
    counts = {r.table_name: r.row_count for r in jobs.build_snapshot(spark, loc, out, "2027-01-01T00:00:00Z").collect()}
    again = {r.table_name: r.row_count for r in jobs.build_snapshot(spark, loc, out, "2027-01-02T00:00:00Z").collect()}
    assert counts == again
    assert counts["metadata"] == 4
    stored = spark.read.parquet(os.path.join(out, "condition_occurrence"))
    curated = jobs.standard_conditions(spark, loc)
    assert stored.exceptAll(curated).count() == 0 and curated.exceptAll(stored).count() == 0
    tsv = spark.read.option("sep", "\t").option("header", "true").csv(os.path.join(out, "tsv", "demographics"))
    assert tsv.count() == counts["demographics"]
    meta = dict(spark.read.parquet(os.path.join(out, "metadata")).collect())
    assert meta["created_at_utc"] == "2027-01-02T00:00:00Z"


def test_converted_sheets_read_back_as_their_normalised_rows(spark, loc, scratch):
    out = os.path.join(scratch, "defs")
    report = jobs.convert_definition_sheets(spark, loc, out).collect()
    passing = [r.sheet_name for r in report if r.ok]
    assert passing
    sheet = Workload(spark, loc).raw.phenotype_sheet
    normal = normalize_definitions(sheet)
    for name in passing:
        files = [f for f in os.listdir(os.path.join(out, f"sheet_name={name}")) if f.endswith(".json")]
        assert len(files) == 1
        back = read_definitions_file(spark, os.path.join(out, f"sheet_name={name}", files[0]), validate=False)
        mine = normal.where(F.col("sheet_name") == name).orderBy("row_number").drop("sheet_name", "row_number")
        assert [tuple(r) for r in back.drop("ordinal").collect()] == [tuple(r) for r in mine.collect()]


def test_sheet_evaluation_matches_each_sheet_evaluated_alone(spark, loc, scratch):
    out = os.path.join(scratch, "defs")
    jobs.convert_definition_sheets(spark, loc, out)
    got: dict[str, set] = {}
    for r in jobs.evaluate_sheet_definitions(spark, loc).collect():
        got.setdefault(r.sheet_name, set()).add((r.phenotype_id, r.n_universe, r.n_cases, r.n_controls))
    assert got
    for name in os.listdir(out):
        if not name.startswith("sheet_name="):
            continue
        sheet = name.split("=", 1)[1]
        part = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".json")][0]
        with open(os.path.join(out, name, part), encoding="utf-8") as fh:
            lines = [line.rstrip("\n") for line in fh if line.strip()]
        ids = [json.loads(line)["phenotype_id"].lower() for line in lines]
        if len(set(ids)) < len(ids):
            assert sheet not in got  # a sheet with repeated ids is skipped whole
            continue
        alone = os.path.join(scratch, f"alone-{len(got)}-{abs(hash(sheet))}")
        os.makedirs(alone)
        for table in os.listdir(loc):
            if table != "phenotype_jsonl.parquet":
                os.symlink(os.path.join(loc, table), os.path.join(alone, table))
        pq.write_table(
            pa.table({"line_no": pa.array(range(1, len(lines) + 1), pa.int64()), "line": lines}),
            os.path.join(alone, "phenotype_jsonl.parquet"),
        )
        expected = {
            (r.phenotype_id, r.n_universe, r.n_cases, r.n_controls) for r in jobs.phenotype_summary(spark, alone).collect()
        }
        assert got.pop(sheet) == expected, sheet
    assert not got


def test_refresh_resumes_without_reapplying_batches(spark, loc, scratch):
    from phenoforge.plans import refresh

    times = sorted(
        t for t in pq.read_table(os.path.join(loc, "condition_occurrence.parquet"), columns=["etl_load_time"])
        .column(0).to_pylist() if t is not None
    )
    cut, b1, b2 = times[len(times) // 3], times[len(times) // 2], times[3 * len(times) // 4]
    root = os.path.join(scratch, "refresh")
    jobs.refresh_snapshot_incremental(spark, loc, root, cut, [b1])  # stopped after one batch
    final = jobs.refresh_snapshot_incremental(spark, loc, root, cut, [b1, b2, None])
    again = jobs.refresh_snapshot_incremental(spark, loc, root, cut, [b1, b2, None])
    log = refresh._log(spark, root)
    assert [r.version for r in log] == [0, 1, 2, 3]
    expected = (
        jobs.standard_conditions(spark, loc)
        .select(F.lit("Condition").alias("domain"), F.col("condition_occurrence_id").alias("occurrence_id"))
        .unionByName(
            jobs.standard_procedures(spark, loc).select(
                F.lit("Procedure").alias("domain"), F.col("procedure_occurrence_id").alias("occurrence_id")
            )
        )
    )
    keys = final.select("domain", "occurrence_id")
    assert keys.exceptAll(expected).count() == 0 and expected.exceptAll(keys).count() == 0
    assert again.exceptAll(final).count() == 0 and final.exceptAll(again).count() == 0
    proc_times = pq.read_table(os.path.join(loc, "procedure_occurrence.parquet"), columns=["etl_load_time"]).column(0)
    assert log[-1].high_water == max([max(times)] + [t for t in proc_times.to_pylist() if t is not None])
