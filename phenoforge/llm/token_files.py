"""Tokenised corpora as compressed token files: writing them in document order and reading them.

A token file set is a Parquet dataset with one row per segment: the documents it holds and their
coded ids (``range_coding``). Spark's writer commits it, so a lost executor leaves no half-written
file, and any store that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phenoforge.llm.range_coding import decode_segment, encode_segment
from phenoforge.llm.tables import map_texts
from phenoforge.llm.word_tokens import word_tokenizer

SEGMENT_IDS = 2_000_000
SEGMENTS = "shard int, segment int, start_in_shard long, n_tokens long, doc_ids array<long>, lengths array<long>, data binary"
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, shards: int | None = None) -> None:
    """Encode every text and write the ids in ascending ``doc_id`` order below ``path``.

    ``tokenizer`` is the definition (the text of a tokenizer file). ``end_id`` closes each document.
    A null text counts as empty; documents without an id come first; repeated ids stay next to each
    other, ordered by text. Each shard is one range of ids. A segment closes at the first document
    end after ``SEGMENT_IDS`` ids, so a task holds one segment, not its whole shard.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(rows: Iterable[tuple]) -> Iterator[tuple]:
        words, shard = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        docs, lengths, parts, held, start, number = [], [], [], 0, 0, 0
        for doc_id, text in rows:
            ids = words.encode(text) + end
            docs.append(doc_id)
            lengths.append(len(ids) // 4)
            parts.append(ids)
            held += len(ids) // 4
            if held >= SEGMENT_IDS:
                yield shard, number, start, held, docs, lengths, encode_segment(np.frombuffer(b"".join(parts), "<u4"))
                docs, lengths, parts, held, start, number = [], [], [], 0, start + held, number + 1
        if docs:
            yield shard, number, start, held, docs, lengths, encode_segment(np.frombuffer(b"".join(parts), "<u4"))

    spark = documents.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    map_texts(ordered, segments, SEGMENTS, rows_per_batch=1).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (packed little-endian unsigned 32-bit integers). Every block's checksum is verified."""
    files = spark.read.schema(SEGMENTS).parquet(path)
    by_shard = files.groupBy("shard").agg(F.sum("n_tokens").alias("held"))  # a row per file of the set
    offsets = by_shard.select("shard", (F.sum("held").over(Window.orderBy("shard")) - F.col("held")).alias("before"))
    placed = files.join(F.broadcast(offsets), "shard").withColumn("start", F.col("before") + F.col("start_in_shard"))

    def documents(rows: Iterable[tuple]) -> Iterator[tuple]:
        for start, docs, lengths, data in rows:
            ids = decode_segment(data).tobytes()
            at = 0
            for doc_id, n in zip(docs, lengths):
                yield doc_id, start + at, n, ids[4 * at : 4 * (at + n)]
                at += n

    return map_texts(placed, documents, TOKENS, ("start", "doc_ids", "lengths", "data"))


def token_digests(tokens: DataFrame) -> DataFrame:
    """Replace the ids of each document by their unsigned CRC-32, to compare file sets cheaply."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
