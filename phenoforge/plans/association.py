"""Input files for association tools: one phenotype file and one covariate file for each ancestry."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoforge.operators import report
from phenoforge.operators.cohort import Classification
from phenoforge.session import sized_lookup

PERSON = ("FID", "IID")  # family and individual: both are the person's id
FORMAT = {"sep": "\t", "header": True, "nullValue": "NA"}


def study_covariates(persons: DataFrame, ancestry_preds: DataFrame, components: int = 16) -> DataFrame:
    """``person_id``, sex (1 male, 2 female), age at consent and principal components; null where a value is not finite."""
    pca = report.person_pca(ancestry_preds)
    values = {f"PC{k + 1}": F.get("pca_features", F.lit(k)) for k in range(components)}
    finite = {pc: F.when(~F.isnan(v) & (F.abs(v) < float("inf")), v) for pc, v in values.items()}
    sex = F.when(F.col("sex_at_birth") == "Male", 1).when(F.col("sex_at_birth") == "Female", 2)
    return persons.join(pca, "person_id", "left").select(
        "person_id", sex.alias("sex"), "age_at_consent", *(v.alias(pc) for pc, v in finite.items())
    )


def write_study_file(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` in its order behind the two id columns, and reopen what was written.

    ``path`` becomes a folder of parts in order, each with the header, so that no single task writes all persons.
    """
    named = table.select(*(F.col("person_id").alias(c) for c in PERSON), *(F.col(quoted(c)) for c in table.columns if c != "person_id"))
    named.write.mode("overwrite").options(**FORMAT).csv(path)
    return table.sparkSession.read.options(**FORMAT, enforceSchema=False, maxColumns=len(named.columns) + 1).schema(named.schema).csv(path)


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def usable_sample(ancestry: str, phenotypes: DataFrame, covariates: DataFrame) -> DataFrame:
    """Counts for each phenotype column: cases, controls, and labelled persons without a missing covariate."""
    complete = covariates.select("IID", reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in covariates.columns)).alias("complete"))
    complete, _ = sized_lookup(complete)  # wide rows are not shuffled to meet it
    names = [c for c in phenotypes.columns if c not in PERSON]
    labels = F.inline(F.array(*(F.struct(F.lit(c).alias("phenotype_id"), F.col(quoted(c)).alias("status")) for c in names)))
    return phenotypes.join(complete, "IID").select("complete", labels).groupBy("phenotype_id").agg(
        F.count_if(F.col("status") == 1).alias("n_cases"),
        F.count_if(F.col("status") == 0).alias("n_controls"),
        F.count_if(F.col("status").isNotNull() & F.col("complete")).alias("n_complete"),
    ).select(F.lit(ancestry).alias("ancestry"), "phenotype_id", "n_cases", "n_controls", "n_complete")


def write_study_files(spark: SparkSession, c: Classification, covariates: DataFrame, out_dir: str) -> DataFrame:
    """Write ``<ancestry>.phenotypes.tsv`` and ``<ancestry>.covariates.tsv`` below ``out_dir`` for every ancestry.

    Both hold the same persons in the same order. A definition without a case or without a control in an ancestry
    has no column there. Returns the usable sample of every column, counted from the written files. ``c`` must
    keep its evidence: it is read once for each ancestry, and gives the order of the files.
    """
    counts = report.labelled_counts(c, "ancestry").where("ncases > 0 and ncontrols > 0").select("ancestry", "phenotype_id").collect()
    ancestries = [r.ancestry for r in c.base.select("ancestry").distinct().collect()]

    def write(ancestry: str) -> DataFrame | None:
        ids = [r.phenotype_id for r in counts if r.ancestry == ancestry]
        persons = c.persons.where(F.col("ancestry") == ancestry)
        matrix = report.phenotype_matrix(replace(c, persons=persons), c.params.where(F.col("phenotype_id").isin(ids)))
        # Every person has a covariate row, even if all its values are missing.
        own = persons.select("person_id").join(covariates, "person_id", "left").orderBy("person_id")
        stem = f"{out_dir.rstrip('/')}/{quote(ancestry, safe='')}"
        files = write_study_file(matrix, f"{stem}.phenotypes.tsv"), write_study_file(own, f"{stem}.covariates.tsv")
        return usable_sample(ancestry, *files) if ids else None

    with ThreadPoolExecutor(max_workers=4) as pool:
        samples = [s for s in pool.map(write, ancestries) if s is not None]
    empty = spark.createDataFrame([], "ancestry string, phenotype_id string, n_cases bigint, n_controls bigint, n_complete bigint")
    return reduce(DataFrame.union, samples, empty)
