"""Reports over the classification: counts, masking, summaries, matrix and cohort descriptions."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phenoforge.operators.cohort import Classification, label_steps
from phenoforge.operators.curate import dated
from phenoforge.schemas import MASK_BELOW, MASK_TEXT
from phenoforge.session import sized_lookup


CASES_AND_CONTROLS = {"ncases": "status = 1", "ncontrols": "status = 0"}


def counted(c: Classification, measures: dict[str, Column | str], by: tuple[str, ...] = ()) -> DataFrame:
    """For every definition and group of base persons, how many persons fulfil each measure.

    A measure is a condition on the steps of the classification. Only pairs with evidence are counted one by
    one. All other persons of a group share the definition's label without evidence, so their number is enough.
    Returns the definition's columns, ``by``, the group's size ``n_base`` and the measures.
    """
    measures = {name: F.expr(m) if isinstance(m, str) else m for name, m in measures.items()}
    groups = c.base.groupBy(*by).agg(F.count(F.lit(1)).alias("n_base"))
    sizes = json.dumps([r.asDict() for r in groups.collect()])  # one row for each ancestry and sex at most
    seen = c.seen.groupBy("def_key", *by).agg(
        F.count(F.lit(1)).alias("n_seen"), *(F.count_if(m).alias(f"seen_{name}") for name, m in measures.items())
    )
    every = c.without_evidence.select(
        *c.params.columns,
        *(F.coalesce(m, F.lit(False)).alias(f"else_{name}") for name, m in measures.items()),
        F.inline(F.from_json(F.lit(sizes), T.ArrayType(groups.schema))),
    )
    unseen = F.col("n_base") - F.coalesce("n_seen", F.lit(0))
    totals = [
        (F.coalesce(f"seen_{name}", F.lit(0)) + F.when(F.col(f"else_{name}"), unseen).otherwise(0)).alias(name) for name in measures
    ]
    return every.join(seen, ["def_key", *by], "left").select(*c.params.columns, *by, "n_base", *totals)


def labelled_counts(c: Classification, *by: str) -> DataFrame:
    """Cases and controls per definition and group; a group with neither has no row."""
    counts = counted(c, CASES_AND_CONTROLS, by)
    return counts.where("ncases + ncontrols > 0").select("ordinal", "phenotype_id", *by, "ncases", "ncontrols")


def ancestry_counts(c: Classification) -> DataFrame:
    return labelled_counts(c, "ancestry")


def mask(col: str):
    """A count as decimal text, or ``<20`` for any count from 0 to 19."""
    return F.when(F.col(col) < MASK_BELOW, F.lit(MASK_TEXT)).otherwise(F.col(col).cast("string")).alias(col)


def masked_counts(counts: DataFrame) -> DataFrame:
    """Per-cell masking of small counts, as exported beside the matrix."""
    return counts.select("ordinal", "phenotype_id", "ancestry", mask("ncases"), mask("ncontrols"))


def shareable_counts(counts: DataFrame) -> DataFrame:
    """Counts per definition and ancestry with their total (null ancestry), safe to publish together.

    A small count could be recovered from the total if it alone were hidden. So besides every count below the limit,
    the smallest larger ones are hidden until at least two are, and these sum to the limit or more. Hidden counts are ``*``.
    """
    sums = [F.sum(m).alias(m) for m in CASES_AND_CONTROLS]
    rows = counts.groupingSets([[F.col("phenotype_id"), F.col("ancestry")], [F.col("phenotype_id")]], "phenotype_id", "ancestry").agg(*sums)

    def shown(measure: str) -> Column:
        # Hidden counts are always the smallest ones. A total has nothing beside it.
        ordered = Window.partitionBy("phenotype_id", F.col("ancestry").isNull()).orderBy(measure, "ancestry")
        smaller = ordered.rowsBetween(Window.unboundedPreceding, -1)
        exposed = (F.count(measure).over(smaller) < 2) | (F.sum(measure).over(smaller) < MASK_BELOW)
        needed = (F.min(measure).over(smaller) < MASK_BELOW) & exposed
        return F.when((F.col(measure) < MASK_BELOW) | needed, "*").otherwise(F.col(measure).cast("string")).alias(measure)

    return rows.select("phenotype_id", "ancestry", *(shown(m) for m in CASES_AND_CONTROLS))


def sex_counts(c: Classification) -> DataFrame:
    """Cases and controls per definition and sex at birth, small cells masked per cell."""
    return labelled_counts(c, "sex_at_birth").select(
        "ordinal", "phenotype_id", "sex_at_birth", mask("ncases"), mask("ncontrols")
    )


def phenotype_matrix(c: Classification, definitions: DataFrame | None = None) -> DataFrame:
    """Wide table: one row per base person in the order of ``c.persons``, one status column per definition, in their order.

    ``definitions`` may be some rows of ``c.params``, under other ids. Only the definitions for which a person has
    evidence are labelled one by one. The others get their usual label, a block of persons at a time.
    """
    every = c.without_evidence.select("def_key", "phenotype_id", "needs_uc", "needs_up", "lo", "hi", "status").orderBy("def_key")
    rows = every.collect()
    chosen = rows if definitions is None else definitions.select("def_key", "phenotype_id").orderBy("def_key").collect()
    table = F.from_json(F.lit(json.dumps([r.asDict() for r in rows])), T.ArrayType(every.schema))
    labels = F.transform(F.map_entries("ev"), lambda e: label_steps(e["value"], F.get(table, e["key"].cast("int")).getField)["status"])
    found = c.persons.select(
        "person_id",
        F.coalesce(F.map_keys("ev"), F.array().cast("array<bigint>")).alias("keys"),
        F.coalesce(labels, F.array().cast("array<int>")).alias("labels"),
    )
    usual = np.array([-1 if rows[r.def_key].status is None else rows[r.def_key].status for r in chosen], dtype=np.int32)
    column_of = np.full(len(rows), -1)
    column_of[[r.def_key for r in chosen]] = np.arange(len(chosen))
    schema = T.StructType([T.StructField("person_id", T.LongType()), *(T.StructField(r.phenotype_id, T.IntegerType()) for r in chosen)])
    return found.mapInArrow(lambda batches: _matrix_blocks(batches, usual, column_of, schema.names), schema)


def _matrix_blocks(batches: Iterator[pa.RecordBatch], usual: np.ndarray, column_of: np.ndarray, names: list[str], cells: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Spread each person's labels over one column per definition, at most about ``cells`` at a time; -1 is null."""
    size = max(1, cells // max(1, len(usual)))
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            ids, keys, labels = batch.slice(start, size).columns
            block = np.repeat(usual[:, None], len(ids), axis=1)
            person = np.repeat(np.arange(len(ids)), keys.value_lengths().to_numpy(zero_copy_only=False))
            column = column_of[keys.flatten().to_numpy(zero_copy_only=False)]
            wanted = column >= 0
            block[column[wanted], person[wanted]] = labels.flatten().fill_null(-1).to_numpy(zero_copy_only=False)[wanted]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(values, mask=values < 0) for values in block)], names=names)


def phenotype_summary(c: Classification) -> DataFrame:
    """Per definition: base, universe, case, control and unlabelled counts (zero rows kept)."""
    counts = counted(c, {"n_universe": F.col("in_universe"), "n_cases": F.col("status") == 1, "n_controls": F.col("status") == 0})
    return counts.select(
        "ordinal", "phenotype_id", "n_base", "n_universe", "n_cases", "n_controls", F.expr("n_base - n_cases - n_controls").alias("n_unlabelled")
    )


def phenotype_attrition(c: Classification) -> DataFrame:
    """Persons surviving each classification step, per definition."""
    candidate = F.col("in_universe") & F.col("first_case_date").isNotNull()
    control_candidate = F.col("in_universe") & F.col("first_case_date").isNull()
    steps = {
        "n_included": F.col("included"),
        "n_universe": F.col("in_universe"),
        "n_case_candidates": candidate,
        "n_age_failed": candidate & ~F.col("age_ok"),
        "n_case_excluded": candidate & F.col("age_ok") & F.col("case_excl"),
        "n_cases": F.col("status") == 1,
        "n_control_candidates": control_candidate,
        "n_control_excluded": control_candidate & F.col("ctrl_excl"),
        "n_controls": F.col("status") == 0,
    }
    return counted(c, steps).select("phenotype_id", "n_base", *steps)


def person_label_profile(c: Classification) -> DataFrame:
    """Per base person: how many definitions label them case, control or neither."""
    unlike = F.col("needs_uc") | F.col("needs_up")  # such a definition leaves persons without evidence unlabelled
    seen = c.seen.groupBy("person_id").agg(
        F.count_if(F.col("status") == 1).alias("n_case"), (F.count_if(F.col("status") == 0) - F.count_if(~unlike)).alias("more_controls")
    )
    controls_without_evidence = F.lit(c.params.where(~unlike).count())
    profile = c.base.select("person_id").join(seen, "person_id", "left").select(
        "person_id",
        F.coalesce("n_case", F.lit(0)).cast("int").alias("n_case"),
        (controls_without_evidence + F.coalesce("more_controls", F.lit(0))).cast("int").alias("n_control"),
    )
    return profile.withColumn("n_null", (F.lit(c.n_definitions) - F.col("n_case") - F.col("n_control")).cast("int"))


def prevalence_rollup(c: Classification) -> DataFrame:
    """Cases, controls and case share per definition by ancestry and sex, with subtotals.

    Grouping sets (ancestry, sex), (ancestry), (sex) and () within each definition; a null in
    ``ancestry`` or ``sex_at_birth`` means "all".
    """
    counts = labelled_counts(c, "ancestry", "sex_at_birth")
    groups = (("ancestry", "sex_at_birth"), ("ancestry",), ("sex_at_birth",), ())
    out = counts.groupingSets([[F.col(k) for k in ("phenotype_id", *g)] for g in groups], "phenotype_id", "ancestry", "sex_at_birth").agg(
        F.sum("ncases").alias("n_cases"), F.sum("ncontrols").alias("n_controls")
    )
    return out.select(
        "phenotype_id",
        "ancestry",
        "sex_at_birth",
        "n_cases",
        "n_controls",
        (F.col("n_cases") / (F.col("n_cases") + F.col("n_controls"))).alias("prevalence"),
    )


def case_age_histogram(cases: DataFrame, width: int = 5) -> DataFrame:
    """Cases per definition in ``width``-year bins of age at the first case event."""
    bin_start = (F.floor(F.col("age") / width) * width).cast("int")
    return cases.groupBy("phenotype_id", bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n_cases"))


def _pair_counts(pdf: pd.DataFrame, chunk: int = 4096, tile: int = 2048) -> pd.DataFrame:
    """Shared-case counts for all definition pairs within one block of persons (numpy matmul).

    Definitions are taken ``tile`` at a time on each side, so memory stays at a few
    ``chunk x tile`` incidence slices and one ``tile x tile`` product however many definitions
    there are. The diagonal holds each definition's case count within the block.
    """
    ids, codes = np.unique(pdf["phenotype_id"].to_numpy(dtype=object), return_inverse=True)
    persons, prow = np.unique(pdf["person_id"].to_numpy(), return_inverse=True)
    d = len(ids)
    order = np.argsort(prow, kind="stable")
    prow, codes = prow[order], codes[order]
    bounds = np.searchsorted(prow, np.arange(0, len(persons) + chunk, chunk))

    def slice_of(rows: np.ndarray, cols: np.ndarray, start: int, width: int) -> np.ndarray:
        m = np.zeros((chunk, width), dtype=np.float32)
        keep = (cols >= start) & (cols < start + width)
        m[rows[keep], cols[keep] - start] = 1.0
        return m

    parts = []
    for a0 in range(0, d, tile):
        for b0 in range(a0, d, tile):
            wa, wb = min(tile, d - a0), min(tile, d - b0)
            total = np.zeros((wa, wb), dtype=np.int64)
            for i in range(len(bounds) - 1):
                lo, hi = bounds[i], bounds[i + 1]
                if lo == hi:
                    continue
                rows, cols = prow[lo:hi] - i * chunk, codes[lo:hi]
                total += np.rint(slice_of(rows, cols, a0, wa).T @ slice_of(rows, cols, b0, wb)).astype(np.int64)
            if a0 == b0:
                total = np.triu(total)
            a, b = np.nonzero(total)
            parts.append(pd.DataFrame({"phenotype_a": ids[a + a0], "phenotype_b": ids[b + b0], "n_both": total[a, b]}))
    if not parts:
        return pd.DataFrame({"phenotype_a": [], "phenotype_b": [], "n_both": np.array([], dtype=np.int64)})
    return pd.concat(parts, ignore_index=True)


def case_overlap(cases: DataFrame, blocks: int | None = None) -> DataFrame:
    """Case-set overlap for every pair of definitions sharing at least one case.

    Persons are hashed into blocks; within a block the person x definition incidence matrix is
    multiplied by its transpose in numpy (a few thousand persons at a time), giving at most one
    row per definition pair per block. The pair counts are then summed across blocks; the
    diagonal of the same sums gives each definition's case count, so the cases are computed once.
    No pair of rows is ever emitted per person, and a block's memory is bounded by the chunk size.
    """
    spark = cases.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = cases.select(
        "phenotype_id", "person_id", F.pmod(F.xxhash64("person_id"), F.lit(blocks)).alias("block")
    )
    pairs = keyed.groupBy("block").applyInPandas(
        lambda pdf: _pair_counts(pdf), schema="phenotype_a string, phenotype_b string, n_both long"
    )
    # At most D x D rows; kept so the three uses below share one evaluation of the cases.
    summed, _ = sized_lookup(pairs.groupBy("phenotype_a", "phenotype_b").agg(F.sum("n_both").alias("n_both")))
    diagonal = summed.where(F.col("phenotype_a") == F.col("phenotype_b"))
    sa = diagonal.select("phenotype_a", F.col("n_both").alias("n_a"))
    sb = diagonal.select(F.col("phenotype_a").alias("phenotype_b"), F.col("n_both").alias("n_b"))
    shared = summed.where(F.col("phenotype_a") < F.col("phenotype_b"))
    out = shared.join(sa, "phenotype_a").join(sb, "phenotype_b")
    return out.select(
        "phenotype_a",
        "phenotype_b",
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        F.col("n_both").cast("bigint").alias("n_both"),
        (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("jaccard"),
    )


def person_pca(ancestry_preds: DataFrame) -> DataFrame:
    """A person's principal components when all their non-null lists agree, else null."""
    agg = ancestry_preds.groupBy(F.col("research_id").alias("person_id")).agg(
        F.min("pca_features").alias("lo"), F.max("pca_features").alias("hi")
    )
    return agg.select("person_id", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("pca_features"))


def gwas_covariates(c: Classification) -> DataFrame:
    """Labelled persons of every definition with sex, age at consent, ancestry and components.

    ``c`` is classified over a base universe that already carries ``age_at_consent`` and
    ``pca_features``: covariates are joined per person before the dense expansion, so no
    labelled row is reshuffled to pick them up.
    """
    labelled = c.dense.where(F.col("status").isNotNull())
    return labelled.select(
        "phenotype_id", "person_id", "status", "sex_at_birth", "age_at_consent", "ancestry", "pca_features"
    )


def top_conditions_per_ancestry(curated_conditions: DataFrame, base: DataFrame, concept: DataFrame, k: int = 10) -> DataFrame:
    """Per ancestry, the ``k`` standard conditions recorded for the most eligible persons.

    Ties go to the smaller concept id. The ranking window is partitioned by ancestry and holds at
    most one row per concept of the vocabulary.
    """
    pairs = dated(curated_conditions).select("person_id", "concept_id").distinct()
    persons = base.select("person_id", "ancestry")
    counts = pairs.join(persons, "person_id").groupBy("ancestry", "concept_id").agg(F.count(F.lit(1)).alias("n_persons"))
    w = Window.partitionBy("ancestry").orderBy(F.col("n_persons").desc(), F.col("concept_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = concept.select("concept_id", "concept_name")
    return ranked.join(names, "concept_id", "left").select(
        "ancestry", F.col("rank").cast("int").alias("rank"), "concept_id", "concept_name", F.col("n_persons").cast("bigint")
    )
