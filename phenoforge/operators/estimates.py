"""Cheap estimates for sizing and describing cohorts at scale, and ancestry imputation."""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.operators.curate import read_ancestry
from phenoforge.operators.report import person_pca

PCA_LENGTH = 16


def approx_case_age_quantiles(cases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of age at the first case event per definition (Greenwald-Khanna sketches,
    merged map-side; rank error at most 1/accuracy of the case count)."""
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    agg = cases.where(F.col("age").isNotNull()).groupBy("phenotype_id").agg(
        F.count(F.lit(1)).alias("n_cases"), q.alias("q")
    )
    return agg.select(
        "phenotype_id", "n_cases", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def frequent_concepts(current_conditions: DataFrame, share: float = 0.01) -> DataFrame:
    """Condition concepts holding at least ``share`` of all current condition records.

    Counts per concept are exact: the grouped count is combined map-side, so the shuffle carries
    one row per concept per task whatever the record count. The per-concept counts are kept, the
    total is summed from them by a distributed aggregate (one number reaches the driver), and the
    kept counts are filtered against it.
    """
    per_concept = (
        current_conditions.groupBy(F.col("concept_id").alias("condition_concept_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    total = per_concept.agg(F.sum("n")).collect()[0][0] or 0
    # Exact decimal threshold: a binary float share * total can land just above a whole count.
    threshold = Decimal(str(share)) * total
    return per_concept.where(F.col("n") >= F.lit(threshold)).select(
        "condition_concept_id", F.col("n").cast("bigint").alias("n_records_est")
    )


def ancestry_training_frame(ancestry_preds: DataFrame) -> DataFrame:
    """Per person of the ancestry file: label (null when missing or conflicting) and the one
    16-value component list of their rows (null when absent or disagreeing)."""
    labels = read_ancestry(ancestry_preds).select("person_id", "ancestry_pred")
    pcs = person_pca(ancestry_preds).where(F.size("pca_features") == PCA_LENGTH)
    return labels.join(pcs, "person_id", "left")


def impute_missing_ancestry(ancestry_preds: DataFrame, holdout_modulus: int = 10) -> DataFrame:
    """Nearest-centroid prediction of ancestry from principal components.

    Centroids are per-label means of the training persons (labelled, with components, id not
    divisible by ``holdout_modulus``): one grouped aggregation whose result has one row per
    label. They are brought to the driver (labels x 16 numbers) and applied as column
    expressions, so scoring is a narrow map over the persons with no join. Held-out persons
    (labelled, id divisible by the modulus) are scored to measure accuracy; persons without a
    usable label are scored for review. ``confidence`` is the best centroid's share of the
    inverse squared distances.
    """
    frame = ancestry_training_frame(ancestry_preds).where(F.col("pca_features").isNotNull())
    held = (F.col("person_id") % holdout_modulus) == 0
    train = frame.where(F.col("ancestry_pred").isNotNull() & ~held)
    centroids = (
        train.groupBy("ancestry_pred")
        .agg(*[F.avg(F.col("pca_features")[i]).alias(f"c{i}") for i in range(PCA_LENGTH)])
        .orderBy("ancestry_pred")
        .collect()
    )
    if not centroids:
        raise ValueError("No labelled persons with principal components to train on")
    eps = F.lit(1e-12)
    scored = []
    for row in centroids:
        d = sum((F.col("pca_features")[i] - F.lit(float(row[f"c{i}"]))) ** 2 for i in range(PCA_LENGTH))
        scored.append(F.struct(d.alias("d"), F.lit(row["ancestry_pred"]).alias("label")))
    candidates = F.array(*scored)
    best = F.array_min(candidates)
    inv_total = F.aggregate(candidates, F.lit(0.0), lambda acc, s: acc + 1.0 / (s["d"] + eps))
    targets = frame.where((F.col("ancestry_pred").isNotNull() & held) | F.col("ancestry_pred").isNull())
    return targets.select(
        "person_id",
        best["label"].alias("predicted"),
        ((F.lit(1.0) / (best["d"] + eps)) / inv_total).alias("confidence"),
        F.col("ancestry_pred").isNotNull().alias("held_out"),
    )
