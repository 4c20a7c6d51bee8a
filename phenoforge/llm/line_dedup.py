"""Removing lines that repeat an earlier line of the corpus, exactly or up to one edited character.

Exact repeats meet by the hash of the line, whatever its length. Near repeats are sought among longer
lines only. Two lines within one edit become equal once at most one character is deleted from each. So every line
emits all its variants with one character deleted as hashed keys, and equal keys meet in a shuffle.
Lines whose first and second halves both occur nowhere else cannot have such a partner, and emit
nothing. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoforge.llm.tables import staged

# One character makes a different line of a shorter one ("Part 1", "Part 2"): those repeat only exactly.
MIN_CHARS_NEAR = 20
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
WINDOW = 64  # characters that are spelled out around a deletion; what lies outside is hashed once
PLACE = ("doc_id", "text_key", "line_no")


def text_lines(documents: DataFrame, *more: str) -> DataFrame:
    """Lines that are not blank: place, normalised ``line`` and its hash ``h``."""
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.split("text", "\n").alias("lines"), *more)
    lines = keyed.select("doc_id", "text_key", *more, F.posexplode("lines").alias("line_no", "line"))
    lines = lines.withColumn("line", F.lower(F.btrim("line", F.lit(WHITE_SPACE)))).where("line <> ''")
    return lines.withColumn("h", F.xxhash64("line"))


def half_keys() -> Column:
    """Hashes of both halves of a line, also as a line that is one character shorter has them.

    Null for lines under ``MIN_CHARS_NEAR`` characters, which take no part in the search for near repeats.
    """
    n = F.char_length("line")
    halves = []
    for size in (F.floor(n / 2), F.floor((n - 1) / 2)):
        size = size.cast("int")
        halves += [F.xxhash64(F.lit(0), size, F.left("line", size)), F.xxhash64(F.lit(1), size, F.right("line", size))]
    return F.when(n >= MIN_CHARS_NEAR, F.array_distinct(F.array(*halves)))


def deletion_variants(lines: DataFrame) -> DataFrame:
    """``h, first, key, cut``: a key for the line itself (``cut`` 0) and one for each deleted character.

    A key covers the whole remaining text: the part before a window, the window, the part after.
    Only the window is written out per deletion, so long lines do not cost their length squared.
    """
    n = F.char_length("line")
    blocks = lines.withColumn("n", n).withColumn("at", F.explode(F.sequence(F.lit(0), n, F.lit(WINDOW))))
    before = F.xxhash64(F.left("line", F.col("at")))

    def key(length: Column, window: Column, rest_from: Column) -> Column:
        return F.xxhash64(length, F.col("at"), before, window, F.xxhash64(F.substr("line", rest_from)))

    whole = blocks.select(
        "h", "first", key(F.col("n"), F.substr("line", F.col("at") + 1, F.lit(WINDOW)), F.col("at") + WINDOW + 1).alias("key"), F.lit(0).alias("cut")
    )
    cuts = blocks.where("at < n").select(
        "h", "first", "n", "at", before.alias("before"),
        F.substr("line", F.col("at") + 1, F.lit(WINDOW + 1)).alias("window"),
        F.xxhash64(F.substr("line", F.col("at") + WINDOW + 2)).alias("after"),
        F.explode(F.sequence(F.lit(0), F.least(F.lit(WINDOW - 1), F.col("n") - F.col("at") - 1))).alias("j"),
    )
    shorter = F.concat(F.left("window", F.col("j")), F.substr("window", F.col("j") + 2))
    deleted = cuts.select(
        "h", "first", F.xxhash64(F.col("n") - 1, "at", "before", shorter, "after").alias("key"), (F.col("at") + F.col("j") + 1).alias("cut")
    )
    return whole.union(deleted)


def near_repeats(lines: DataFrame) -> DataFrame:
    """Hashes ``h`` of the distinct ``lines(h, first, line)`` that have an earlier line within one edit.

    Equal keys with the same deleted place are lines with one character exchanged; a line that equals
    another's variant lacks one character of it. Each line is checked against the earliest of each kind.
    """
    variants = deletion_variants(lines).withColumn("who", F.struct("first", "h"))
    by_key, by_place = Window.partitionBy("key"), Window.partitionBy("key", "cut")
    met = (
        variants.withColumn("itself", F.min(F.when(F.col("cut") == 0, F.col("who"))).over(by_key))
        .withColumn("shortened", F.min(F.when(F.col("cut") > 0, F.col("who"))).over(by_key))
        .withColumn("exchanged", F.min("who").over(by_place))
    )
    other = F.when(F.col("cut") == 0, F.array("shortened")).otherwise(F.array("itself", "exchanged"))
    pairs = met.select("h", "who", F.explode(other).alias("other")).where("other < who").select("h", F.col("other.h").alias("earlier")).distinct()
    texts = lines.select("h", "line")
    checked = pairs.join(texts, "h").join(texts.select(F.col("h").alias("earlier"), F.col("line").alias("earlier_line")), "earlier")
    return checked.where(F.levenshtein("line", "earlier_line", 1) >= 0).select("h").distinct()


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, removed``: the numbers (from 0) of the lines to remove from each document."""
    lines = staged(text_lines(documents).select(*PLACE, "h", half_keys().alias("halves")), "lines")
    distinct = lines.groupBy("h").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n"), F.any_value("halves").alias("halves"))
    halves = distinct.select("h", "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low <> high")
    alike = halves.join(shared.select("half"), "half", "left_semi").select("first").distinct()
    wanted = alike.groupBy("first.doc_id", "first.text_key").agg(F.collect_list("first.line_no").alias("wanted"))
    sources = with_places(documents.select("doc_id", "text"), wanted).dropDuplicates(["doc_id", "text_key"])
    texts = text_lines(sources, "wanted").where(F.array_contains("wanted", F.col("line_no")))
    near = near_repeats(staged(texts.select("h", F.struct(*PLACE).alias("first"), "line"), "alike-lines"))
    late = near.withColumn("near", F.lit(True))
    marked = distinct.join(late, "h", "left").where("n > 1 or near").select("h", "first", F.coalesce("near", F.lit(False)).alias("near"))
    removed = lines.join(marked, "h").where(F.col("near") | (F.struct(*PLACE) != F.col("first")))
    return removed.groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("removed"))


def with_places(documents: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table keyed by ``doc_id`` and ``text_key`` to its documents; null ids match each other."""
    right = places.withColumnRenamed("doc_id", "place_id").withColumnRenamed("text_key", "place_key")
    same = F.col("doc_id").eqNullSafe(F.col("place_id")) & (F.xxhash64("text") == F.col("place_key"))
    return documents.join(right, same, how).withColumnRenamed("place_key", "text_key").drop("place_id")


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The same documents and columns, with every line removed that repeats an earlier one.

    Earlier means a smaller ``doc_id`` (null first), then an earlier line. Lines are compared in lower
    case without surrounding white space, and count as repeated up to one inserted, deleted or
    exchanged character; lines under ``MIN_CHARS_NEAR`` characters only if they are equal. Blank lines stay.
    A document whose lines all repeat is left with an empty text; a null text stays null. Rows equal in
    id and text count as one document, and each of them is treated alike.
    """
    packed = documents.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"))
    joined = with_places(packed, repeated_lines(documents), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("removed", k))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*((text if c == "text" else F.col(f"document.`{c}`")).alias(c) for c in documents.columns))
