"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Pairs are found in the middle: if two fingerprints differ in at most two bits, some value lies within
one bit of both. So each fingerprint emits all values within one bit, and equal values meet in a
shuffle. Half of an odd radius of three is one and a half: the third differing bit is covered by
leaving out one of three bit groups in turn. Where just two fingerprints meet in this way, they are
compared directly. Where more meet, they go on to a further step, where values within two bits of
one meet values within one bit of the other. Everything that meets there is at most three bits
apart, so linking each to one of its group keeps every component without listing the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoforge.llm.components import connected_components
from phenoforge.llm.tables import ROW, hides_other_columns, map_texts, numbered, staged

SEED = 42
BITS = 64
RADIUS = 3
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))  # A-Z only
GROUPS = [[bit for bit in range(BITS) if bit % 3 == k] for k in range(3)]


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text as an unsigned integer; 0 without words."""
    words = (text or "").encode("utf-8").translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        shingles: Iterable[bytes] = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(words_per_shingle))))
    n = max(1, len(words) - words_per_shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, n, 8192):
        bits = np.unpackbits(hashes[part : part + 8192].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, words_per_shingle: int = 3, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The long columns ``keys`` and ``bits``, the fingerprint as a signed long."""

    def rows_of(rows: Iterable[tuple]) -> Iterator[tuple]:
        for *names, text in rows:
            bits = fingerprint(text, words_per_shingle)
            yield *names, bits - (1 << BITS) if bits >> (BITS - 1) else bits

    return map_texts(documents, rows_of, "".join(f"{key} long, " for key in keys) + "bits long", (*keys, "text"))


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def changed(bits: str, changes: list[int]) -> Column:
    """One row for each way to flip the bits of one of ``changes``."""
    return F.explode(F.transform(F.array(*(F.lit(signed(c)) for c in changes)), lambda c: F.col(bits).bitwiseXOR(c)))


def within_one_bit(prints: DataFrame) -> DataFrame:
    """``key, bits``: all values within one bit, with each bit group left out in turn."""
    parts = []
    for group in GROUPS:
        kept = [bit for bit in range(BITS) if bit not in group]
        mask = signed(sum(1 << bit for bit in kept))
        near = prints.select("bits", F.col("bits").bitwiseAND(F.lit(mask)).alias("rest"))
        parts.append(near.select(changed("rest", [0, *(1 << bit for bit in kept)]).alias("key"), "bits"))
    return parts[0].union(parts[1]).union(parts[2])


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (``bits``) that join all pairs up to three bits apart."""
    variants = within_one_bit(prints).repartition("key")
    meeting = variants.groupBy("key").agg(F.count("*").alias("n"), F.min("bits").alias("low"), F.max("bits").alias("high"))
    met = variants.join(meeting.where("low <> high").hint("merge"), "key").select("bits", F.when(F.col("n") == 2, F.col("high")).alias("other"))
    apart = F.bit_count(F.col("bits").bitwiseXOR(F.col("other")))
    # Where only two meet, they are compared at once and the lower one carries the link.
    met = staged(met.where(F.col("other").isNull() | ((F.col("bits") != F.col("other")) & (apart <= RADIUS))).distinct(), "met-prints")
    couples = met.where("other is not null").select(F.greatest("bits", "other").alias("a"), F.least("bits", "other").alias("b"))
    close = met.where("other is null").select("bits")
    one = [0, *(1 << i for i in range(BITS))]
    # Of three places on a circle of 64, two are at most 21 apart: one side flips those, the other the third.
    two = [(1 << i) | (1 << (i + gap) % BITS) for i in range(BITS) for gap in range(1, BITS // 3 + 1)]
    inner = close.select(changed("bits", one).alias("key"), "bits")
    centres = inner.groupBy("key").agg(F.min("bits").alias("centre"))
    outer = close.select(changed("bits", two).alias("key"), "bits").union(inner)
    pairs = outer.join(centres.select("key", "centre").hint("shuffle_hash"), "key").where("bits <> centre")
    linked = pairs.select(F.greatest("bits", "centre").alias("a"), F.least("bits", "centre").alias("b")).distinct()
    return couples.union(linked.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS))


def linked_prints(distinct: DataFrame) -> DataFrame:
    """The distinct fingerprints (``bits``) with ``component``, equal for those that are linked."""
    parts = connected_components(near_links(distinct.select("bits")))
    return distinct.join(parts, distinct.bits == parts.node, "left").withColumn("component", F.coalesce("component", "bits")).drop("node")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most three bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of the
    group. Texts without words, null ones included, share fingerprint 0 and so one group. Repeated
    rows come out as often as they came in; a null ``doc_id`` is never a component's name unless the
    whole group has none.
    """
    prints = staged(fingerprints(documents, words_per_shingle), "fingerprints")
    distinct = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    joined = linked_prints(distinct)
    named = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = joined.join(named, "component").select("bits", "component_id")
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


@hides_other_columns
def one_of_each_group(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """The documents without near copies: of each group, exactly one row stays.

    It is a row with the smallest ``doc_id``; one without an id stays only if the whole group has none.
    """
    rows = staged(numbered(documents), "numbered-documents")
    prints = fingerprints(rows, words_per_shingle, ("doc_id", ROW))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("first")
    distinct = staged(prints.groupBy("bits").agg(first), "distinct-prints")
    kept = linked_prints(distinct).groupBy("component").agg(F.min("first").alias("first")).select(f"first.{ROW}")
    return rows.join(kept, ROW, "left_semi").select(*(F.col(f"`{c}`") for c in documents.columns))
