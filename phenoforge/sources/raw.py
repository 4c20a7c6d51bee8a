"""Reading the raw inputs with declared schemas.

A location is either a folder of ``<name>.parquet`` datasets or a catalog namespace
(``catalog.schema``); a namespace without a dot is qualified with ``project`` as a warehouse
dataset name would be. Columns are always bound by name and cast to the declared type, so an
extract with extra or reordered columns reads the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from phenoforge.schemas import RAW_SCHEMAS


def resolve_namespace(project: str | None, dataset: str) -> str:
    """Qualify a dataset name with its project unless it already carries one."""
    if "." in dataset or not project:
        return dataset
    return f"{project}.{dataset}"


def open_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet", project: str | None = None) -> DataFrame:
    """A table as its source has it: ``<location>/<name>.<fmt>``, or ``<namespace>.<name>`` for ``fmt='table'``."""
    if fmt == "table":
        return spark.read.table(f"{resolve_namespace(project, location)}.{name}")
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    return spark.read.parquet(path) if fmt == "parquet" else spark.read.format(fmt).option("header", "true").load(path)


def read_raw_table(
    spark: SparkSession,
    location: str,
    name: str,
    fmt: str = "parquet",
    project: str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read one raw table, keeping the declared columns (or ``columns``) by name.

    An absent column is an error: read as nulls, it would turn cases into controls.
    """
    return declared_columns(open_table(spark, location, name, fmt, project), name, columns)


def read_sheet_file(spark: SparkSession, path: str, sheet_name: str, sep: str = "\t") -> DataFrame:
    """One definition sheet from a headed file of text cells, under the file's own column names.

    A sheet is small and its rows have an order, so one task reads it whole; ``row_number`` counts from the header.
    """
    rows = spark.read.options(sep=sep, header=True, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False).csv(path).coalesce(1)
    return rows.select(F.lit(sheet_name).alias("sheet_name"), (F.monotonically_increasing_id() + 2).cast("int").alias("row_number"), "*")


def read_ancestry_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The ancestry predictions from a headed, tab-separated file; list cells are written as ``[1.5, 2]``."""
    return declared_columns(spark.read.options(sep="\t", header=True).csv(path), "ancestry_preds")


def declared_columns(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """The declared columns of table ``name`` (or ``columns``), cast to their declared types."""
    types = {f.name: f.dataType for f in RAW_SCHEMAS[name].fields}
    wanted = columns or list(types)
    absent = [c for c in wanted if c not in df.columns]
    if absent:
        raise ValueError(f"{name} has no column {', '.join(absent)}")
    lists = {c for c in wanted if isinstance(types[c], ArrayType) and isinstance(df.schema[c].dataType, StringType)}
    return df.select([(F.from_json(c, types[c]) if c in lists else F.col(c).cast(types[c])).alias(c) for c in wanted])


@dataclass
class RawTables:
    """Lazily read raw tables of one location; each table is read at most once per instance.

    With ``ancestry_file``, the ancestry predictions come from that tab-separated file instead.
    """

    spark: SparkSession
    location: str
    fmt: str = "parquet"
    project: str | None = None
    ancestry_file: str | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw_table(self.spark, self.location, name, self.fmt, self.project)
        return self._cache[name]

    @property
    def condition_occurrence(self) -> DataFrame:
        return self.table("condition_occurrence")

    @property
    def procedure_occurrence(self) -> DataFrame:
        return self.table("procedure_occurrence")

    @property
    def cb_search_person(self) -> DataFrame:
        return self.table("cb_search_person")

    @property
    def ancestry_preds(self) -> DataFrame:
        if self.ancestry_file:
            return read_ancestry_tsv(self.spark, self.ancestry_file)
        return self.table("ancestry_preds")

    @property
    def concept(self) -> DataFrame:
        return self.table("concept")

    @property
    def concept_ancestor(self) -> DataFrame:
        return self.table("concept_ancestor")

    @property
    def concept_relationship(self) -> DataFrame:
        return self.table("concept_relationship")

    @property
    def phenotype_sheet(self) -> DataFrame:
        """Under the source's own column names: which of them a sheet may have is for its readers to check."""
        return open_table(self.spark, self.location, "phenotype_sheet", self.fmt, self.project)

    @property
    def phenotype_jsonl(self) -> DataFrame:
        return self.table("phenotype_jsonl")
