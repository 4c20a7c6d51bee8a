"""A keyed table kept current by micro-batches, stored as an append-only change log.

Each micro-batch writes the new state of the keys it touched into its own ``batch=<id>`` folder,
replacing that folder when the batch is replayed after a failure, so a restart never applies a
batch twice. The current table is the newest entry of every key (one shuffle on the key); reads
inside batch ``n`` see only batches before ``n``, which keeps a replayed batch deterministic.

Every ``compact_every`` batches the current table is also written whole as a base
(``base/upto=<id>``); later reads start from the newest base older than the reading batch and
only merge the batches after it, so the work per read is bounded by the table plus a fixed number
of batches rather than by the whole history. A folder counts only once its writer has committed it:
readers pass over a base that is being written or was left unfinished, and merge the batches instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class ChangeLog:
    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], schema: StructType, compact_every: int = 20
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.values = [f.name for f in schema.fields if f.name not in self.keys]
        self.compact_every = compact_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Record the state of the keys in ``df`` as of micro-batch ``batch_id``."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        df.select(cols).write.mode("overwrite").parquet(f"{self.path}/log/batch={int(batch_id)}")
        due = self.compact_every and (int(batch_id) + 1) % self.compact_every == 0
        # A replayed batch finds its base complete, and must not replace what others may be reading.
        if due and int(batch_id) not in self._committed("base", "upto="):
            self.current(before=int(batch_id) + 1).write.mode("overwrite").parquet(
                f"{self.path}/base/upto={int(batch_id)}"
            )

    def _committed(self, kind: str, prefix: str) -> list[int]:
        """Numeric suffixes of the committed ``<kind>/<prefix><n>`` folders (through the cluster file system)."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}")
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        out = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            written = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            if written and name.startswith(prefix) and name[len(prefix):].isdigit():
                out.append(int(name[len(prefix):]))
        return out

    def current(self, before: int | None = None) -> DataFrame:
        """Newest entry of every key (of batches before ``before`` when given)."""
        limit = before if before is not None else float("inf")
        bases = [b for b in self._committed("base", "upto=") if b < limit]
        batches = [b for b in self._committed("log", "batch=") if b < limit]
        upto = max(bases) if bases else -1
        batches = [b for b in batches if b > upto]
        parts = []
        if bases:
            parts.append(
                self.spark.read.schema(self.schema).parquet(f"{self.path}/base/upto={upto}").withColumn("batch", F.lit(upto).cast("long"))
            )
        if batches:
            logged = StructType(self.schema.fields + [StructField("batch", LongType())])
            log = self.spark.read.schema(logged).option("basePath", f"{self.path}/log").parquet(
                *[f"{self.path}/log/batch={b}" for b in batches]
            )
            parts.append(log)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if not self.values:
            return merged.select(*self.keys).distinct()
        # A key appears at most once per batch (and once in the base), so each field can be taken
        # from the newest batch independently; numeric buffers keep this a hash aggregate.
        return merged.groupBy(*self.keys).agg(*[F.max_by(c, "batch").alias(c) for c in self.values])
