"""Nearest vectors by inner product, with randomly rotated one-bit codes.

Every vector is turned at random into at least ``CODE_BITS`` dimensions and kept as the signs of its components, packed to
bits, with two scalars: its length and how well the signs represent it. Counting the bits that a code shares with
a query's components, rounded to four bits, estimates their inner product within a known error bound. Only
vectors whose upper bound reaches the k-th best score found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoforge.llm.tables import staged

SEED = 11
# Longer codes than vectors make better estimates: the error shrinks with the root of this number.
CODE_BITS = 256
# Standard deviations that the bounds allow for. An estimate falls below them for one neighbour in 160.
DEVIATIONS = 2.5
LEVELS = 4  # bits that a query's components are rounded to
QUERY_VALUES = 4_000_000  # numbers in one broadcast block of queries (32 MB)
QUERIES_AT_ONCE, ROWS_AT_ONCE = 128, 2048


def usable(vector: str) -> Column:
    """Neither null nor empty nor zero, without null or non-finite components."""
    column = F.col(vector)
    good = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return column.isNotNull() & F.coalesce(good, F.lit(False)) & F.exists(column, lambda x: x != 0)


def rotation(dimensions: int) -> np.ndarray:
    """Turns vectors into the dimensions of the codes, a multiple of 64, and keeps their inner products."""
    bits = -(-max(dimensions, CODE_BITS) // 64) * 64
    turned, upper = np.linalg.qr(np.random.default_rng(SEED).normal(size=(bits, dimensions)))
    return (turned * np.sign(np.diag(upper))).T


def encode_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """The index: ``vec_id``, ``vector`` as doubles, ``code`` (packed signs), ``norm`` and ``fit``.

    ``fit`` is the inner product of the turned unit vector with its unit sign vector.
    """
    turn = rotation(dimensions)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
            norms = np.linalg.norm(matrix, axis=1)
            turned = (matrix / norms[:, None]) @ turn
            codes = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
            fits = np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes, pa.binary()), pa.array(norms), pa.array(fits)], names=["vec_id", "vector", "code", "norm", "fit"]
            )

    return vectors.mapInArrow(encode, "vec_id long, vector array<double>, code binary, norm double, fit double")


class CodedQueries:
    """Queries turned like the index, their components rounded to ``LEVELS`` bits and packed level by level."""

    def __init__(self, queries: np.ndarray) -> None:
        turned = queries @ rotation(queries.shape[1])
        self.bits = turned.shape[1]
        self.lengths = np.linalg.norm(queries, axis=1)
        self.sums = turned.sum(axis=1)
        self.lowest = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.lowest) / (2**LEVELS - 1), 1e-300)
        rounded = np.rint((turned - self.lowest[:, None]) / self.step[:, None]).astype(np.uint8)
        self.levels = [np.packbits(rounded >> level & 1, axis=1).view(np.uint64) for level in range(LEVELS)]

    def bounds(self, some: slice, codes: np.ndarray, norms: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of ``some`` queries with coded vectors, and how far they may be off."""
        shared = np.zeros((len(self.lengths[some]), len(codes)), np.uint32)
        for level, words in enumerate(self.levels):
            for word in range(codes.shape[1]):
                shared += np.left_shift(np.bitwise_count(words[some, word, None] & codes[None, :, word]), level, dtype=np.uint32)
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.float32)
        scale = (norms / fits / np.sqrt(self.bits)).astype(np.float32)
        step, lowest, sums, lengths = (v[some, None].astype(np.float32) for v in (self.step, self.lowest, self.sums, self.lengths))
        estimate = (2 * step * shared + (2 * lowest * ones - sums)) * scale
        by_signs = np.sqrt(np.maximum(0, 1 - fits**2) / (self.bits - 1)) / fits * norms
        by_rounding = norms / fits / np.sqrt(12)
        return estimate, DEVIATIONS * (lengths * by_signs.astype(np.float32) + step * by_rounding.astype(np.float32))


def search_block(ids: np.ndarray, queries: np.ndarray, dimensions: int, k: int):
    """A function over index batches that gives the best ``k`` of a task for each of these queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded = CodedQueries(queries)
        best = np.full((len(ids), k), -np.inf)
        best_ids = np.full((len(ids), k), np.iinfo(np.int64).max)

        def compare(some: slice, batch: pa.RecordBatch) -> None:
            vec_ids, norms, fits = (batch.column(c).to_numpy() for c in ("vec_id", "norm", "fit"))
            matrix = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint64).reshape(len(vec_ids), -1)
            estimate, error = coded.bounds(some, codes, norms, fits)
            own = ids[some, None] == vec_ids
            floor = best[some, -1]
            if len(vec_ids) > k and np.isinf(floor).any():  # nothing compared yet: k vectors reach their lower bounds
                low = np.where(own, -np.inf, estimate - error)
                floor = np.maximum(floor, np.partition(low, -k, axis=1)[:, -k])
            query, row = np.nonzero((estimate + error >= floor[:, None]) & ~own)
            exact = np.einsum("ij,ij->i", queries[some][query], matrix[row])
            # Merge with the best so far: by query, larger score, smaller id.
            n = len(floor)
            all_query = np.concatenate([np.repeat(np.arange(n), k), query])
            all_score = np.concatenate([best[some].ravel(), exact])
            all_ids = np.concatenate([best_ids[some].ravel(), vec_ids[row]])
            good = all_score >= best[some, -1][all_query]
            good[: n * k] = True
            all_query, all_score, all_ids = all_query[good], all_score[good], all_ids[good]
            order = np.lexsort((all_ids, -all_score, all_query))
            starts = np.searchsorted(all_query[order], np.arange(n))
            chosen = order[starts[:, None] + np.arange(k)]
            best[some], best_ids[some] = all_score[chosen], all_ids[chosen]

        for whole in batches:
            for row in range(0, whole.num_rows, ROWS_AT_ONCE):
                for query in range(0, len(ids), QUERIES_AT_ONCE):
                    compare(slice(query, query + QUERIES_AT_ONCE), whole.slice(row, ROWS_AT_ONCE))
        found = best > -np.inf
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, k)[found.ravel()]), pa.array(best_ids[found]), pa.array(best[found])],
            names=["query_id", "vec_id", "score"],
        )

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, itself excluded.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties to the smaller ``vec_id``; ``score`` is
    the exact inner product in double precision. Rows with an unusable vector or null id take no
    part. Vectors of each length are searched among themselves. Repeated rows are candidates
    of their own. Queries go out in blocks of bounded size; each block meets every row once.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(vector)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    lengths = [r.d for r in rows.select(F.size("vector").alias("d")).distinct().orderBy("d").collect()]
    found = [part for d in lengths for part in nearest_of_length(rows.where(F.size("vector") == d), d, k)]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_of_length(rows: DataFrame, dimensions: int, k: int) -> Iterator[DataFrame]:
    """The best ``k`` that each task found, for one block of queries after the other."""
    index = staged(encode_vectors(rows.select("vec_id", "vector"), dimensions), "vector-index")
    asked = staged(rows.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "vector"), "queries")
    per_block = max(1, QUERY_VALUES // dimensions)
    blocks = -(-asked.count() // per_block)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if part.empty:
            continue
        ids, queries = part["vec_id"].to_numpy(), np.array(part["vector"].tolist(), dtype=float)
        search = search_block(ids, queries, dimensions, k)
        # Written before the next block is fetched, so that only one block of queries is in memory.
        yield staged(index.mapInArrow(search, "query_id long, vec_id long, score double"), "nearest-of-block")
