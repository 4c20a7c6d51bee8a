"""Rejecting documents by plain counts and by lines that a host repeats across its documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.llm.tables import ROW, hides_other_columns, map_texts, numbered, staged, with_computed

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line in more documents of one host than this is part of its pages, not of its texts.
MAX_DOCUMENTS_PER_LINE = 20
# A document is depleted when less than this share of its words is left.
MIN_LEFT = 0.5
COUNTS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    f"host string, lines array<long>, line_words array<int>, {ROW} long"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    if len(words) < 4:
        return 0
    one = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    a, b = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    windows = (one[:-2] * a + one[1:-1]) * b + one[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(found)] |= found
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    text = text or ""
    words = text.encode("utf-8").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def line_key(words: list[bytes]) -> int:
    return xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63)


def line_hashes(text: str | None) -> dict[int, int]:
    """Each distinct line of a text, lower-cased with single spaces and hashed, and its words in all."""
    found: dict[int, int] = {}
    for line in (text or "").lower().encode("utf-8").split(b"\n"):
        words = line.split()
        if words:
            key = line_key(words)
            found[key] = found.get(key, 0) + len(words)
    return found


def without_lines(text: str | None, keys: list[int] | None) -> str | None:
    """The text without the lines that have one of these keys."""
    if not text or not keys:
        return text
    gone = set(keys)
    lines = zip(text.split("\n"), text.lower().encode("utf-8").split(b"\n"))
    return "\n".join(line for line, lowered in lines if line_key(lowered.split()) not in gone)


def count_documents(documents: DataFrame) -> DataFrame:
    """The counts of every text of ``numbered`` documents, with its host (``source``) and hashed lines."""

    def rows_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, source, row in rows:
            lines = line_hashes(text)
            yield doc_id, *text_counts(text), source, list(lines), list(lines.values()), row

    return map_texts(documents, rows_of, COUNTS, ("doc_id", "text", "source", ROW))


def judge_documents(documents: DataFrame) -> DataFrame:
    """Counts and a verdict for every row of ``numbered`` documents, and the keys of the lines it loses (``lost``).

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than half of them repeated. ``kept`` is false
    then, and also where less than half of the words is left without the lines that more than
    ``MAX_DOCUMENTS_PER_LINE`` documents of the same host share. Such a line stays in the host's document
    with the smallest ``doc_id``, so that copied texts are not lost altogether. A null host is a host of its own, and
    a null text has no words. Repeated rows count as documents of their own.
    """
    counted = staged(count_documents(documents), "text-counts")
    lines = counted.select(ROW, "doc_id", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("line")).select(
        ROW, "doc_id", F.xxhash64(F.coalesce("host", F.lit("\0")), "line.lines").alias("key"), "line.lines", F.col("line.line_words").alias("words")
    )
    common = lines.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    common = common.where(F.col("n") > MAX_DOCUMENTS_PER_LINE).select("key", "first_id")
    later = lines.join(common, "key").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    removed = later.groupBy(ROW).agg(F.sum("words").alias("removed"), F.collect_list("lines").alias("lost"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return counted.join(removed, ROW, "left").select(
        ROW, "lost", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (left >= MIN_LEFT * F.col("n_words"))).alias("kept"),
        left.alias("words_left"),
    )


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """Counts and a verdict for every document, as ``judge_documents`` gives them."""
    return judge_documents(numbered(documents)).drop(ROW, "lost")


@hides_other_columns
def keep_by_quality_rules(documents: DataFrame) -> DataFrame:
    """The same columns of the documents that are kept, their texts without the lines that the host repeats."""
    rows = staged(numbered(documents), "numbered-documents")
    kept = rows.join(judge_documents(rows).where("kept").select(ROW, F.col("lost").alias("lost__")), ROW)

    def clean(batch: pa.RecordBatch) -> list[list[str | None]]:
        return [list(map(without_lines, batch.column("text").to_pylist(), batch.column("lost__").to_pylist()))]

    cleaned = with_computed(kept, clean, "clean__ string")
    return cleaned.select(*(F.col("clean__" if c == "text" else f"`{c}`").alias(c) for c in documents.columns))
