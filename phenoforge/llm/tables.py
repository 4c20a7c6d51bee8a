"""Reading corpus tables and staging results in the shared checkpoint folder."""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phenoforge.session import scratch_path

ROW = "row__"
DOCUMENT = ("doc_id", "text", "lang", "source")


def kept_in_process(key: str, make: Callable[[], object]) -> object:
    """A value that later tasks of the same Python worker use again, such as a loaded tokenizer.

    Task code travels with its globals, so a global of this package would start anew in every task.
    Only the latest value of each type of key stays.
    """
    kept = sys.__dict__.setdefault("_kept_by_tasks", {})
    name = key[:40]
    if name not in kept or kept[name][0] != key:
        kept[name] = (key, make())
    return kept[name][1]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for every row (``ROW``). Stage it where the numbers are read twice."""
    return df.withColumn(ROW, F.monotonically_increasing_id())


def hides_other_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a ``stage`` that returns the columns it got: columns that are not a document's own pass under
    neutral names, so that they never meet a name that the stage uses inside."""

    @functools.wraps(stage)
    def run(documents: DataFrame, *args, **options) -> DataFrame:
        names = documents.columns
        neutral = [c if c in DOCUMENT else f"column {k}" for k, c in enumerate(names)]
        return stage(documents.toDF(*neutral), *args, **options).toDF(*names)

    return run


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work nor depend on any executor that did it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(
    documents: DataFrame,
    of_rows: Callable[[Iterable[tuple]], Iterator[tuple]],
    schema: str,
    columns: tuple[str, ...] = ("doc_id", "text"),
    rows_per_batch: int = 2000,
) -> DataFrame:
    """Apply ``of_rows`` to the rows of every partition, streamed through Arrow batches.

    ``of_rows`` gets an iterator over all rows of a partition, so it may keep state such as a memo,
    and yields output tuples in the order of ``schema``. Memory holds one batch, not the partition.
    """
    fields = documents.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(fields)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        held: list[tuple] = []
        size = 0
        for out in of_rows(rows):
            held.append(out)
            size += sum(len(v) for v in out if isinstance(v, (bytes, str, list)))
            if len(held) >= rows_per_batch or size > 32_000_000:
                yield record_batch(held, arrow)
                held, size = [], 0
        if held:
            yield record_batch(held, arrow)

    return documents.select(*(F.col(c) for c in columns)).mapInArrow(run, fields)


def with_computed(df: DataFrame, compute: Callable[[pa.RecordBatch], list], added: str) -> DataFrame:
    """``df`` with the columns ``added`` that ``compute`` gives for each Arrow batch; the others pass unchanged."""
    extra = df.sparkSession.createDataFrame([], added).schema
    fields = StructType([*df.schema.fields, *extra.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(extra)
        for batch in batches:
            new = [pa.array(values, type=field.type) for values, field in zip(compute(batch), arrow)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema=pa.schema([*batch.schema, *arrow]))

    return df.mapInArrow(run, fields)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)], schema=schema
    )
