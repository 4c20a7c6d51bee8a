"""Finding secrets in texts through an inverted index of three-letter sequences.

A rule's regular expression implies sequences of three characters that every match contains. The
index lists, for each such sequence, the documents that have it; intersecting these lists leaves few
documents for the expression itself. Rules without such a sequence run over all documents.
Everything on the data is DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as patterns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoforge.llm.line_dedup import with_places


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``at_least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
)
# Formats that their issuers publish: each has a fixed beginning.
MORE_RULES = (
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES
MASK = "[secret]"
BLOCK = 128  # states that are gathered before they join the others
CHUNK = 1024  # characters


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which a match has one, each a set of lower-case trigrams it has in full.

    An alternative without trigrams, as an empty set, means that every text is a candidate.
    """

    def of(items) -> list[frozenset[str]]:
        found, run = [frozenset()], ""
        for kind, value in [*items, (None, None)]:
            if kind is kinds.LITERAL:
                run += chr(value).lower()
                continue
            here = [frozenset(run[k : k + 3] for k in range(len(run) - 2))]
            run = ""
            if kind is kinds.SUBPATTERN:
                inner = of(value[3])
            elif kind is kinds.BRANCH:
                inner = [query for branch in value[1] for query in of(branch)]
            elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[0] > 0:
                inner = of(value[2])
            else:
                inner = [frozenset()]
            found = [a | b | c for a in found for b in here for c in inner]
        return found

    return list(dict.fromkeys(of(patterns.parse(pattern))))


def trigram_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``trigram, doc_id, text_key`` for the trigrams that some rule asks for."""
    lowered = F.lower("text")
    present = F.array_compact(F.array(*(F.when(F.contains(lowered, F.lit(t)), F.lit(t)) for t in trigrams)))
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(present).alias("trigram"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame | None:
    """``doc_id, text_key, kinds``: the rules whose trigrams a document has. Rules without any are absent."""
    queries = [(rule.kind, q) for rule in rules for q in trigram_query(rule.pattern)]
    queries = [(kind, q) for kind, q in queries if all(p for k, p in queries if k == kind)]
    if not queries:
        return None
    postings = trigram_index(documents, sorted({t for _, q in queries for t in q}))
    listed = postings.groupBy("doc_id", "text_key")
    # Intersecting the lists of a query: its documents are those that stand in each of them.
    met = listed.agg(*(F.count_distinct(F.when(F.col("trigram").isin(*q), F.col("trigram"))).alias(f"q{k}") for k, (_, q) in enumerate(queries)))
    found = F.array_distinct(F.array_compact(F.array(*(F.when(F.col(f"q{k}") == len(q), F.lit(kind)) for k, (kind, q) in enumerate(queries)))))
    return met.select("doc_id", "text_key", found.alias("kinds")).where(F.size("kinds") > 0)


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, first: Column, step: Callable[[Column, Column], Column], block: int = BLOCK) -> Column:
    """The states after each of ``items``, starting from ``first``.

    A list is copied whenever it grows. So states are gathered in blocks, and blocks in a list of their own: twice the items
    take about twice the time.
    """

    def last(states: Column) -> Column:
        return F.element_at(states, -1)

    def fold(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(block))
        return F.aggregate(
            F.transform(starts, lambda k: F.slice(found, k, block)),
            F.array(F.array(first)),
            # Each block starts with the last state of the one before.
            lambda done, part: F.concat(done, F.array(F.aggregate(part, F.array(last(last(done))), lambda states, x: F.concat(states, F.array(step(last(states), x)))))),
            lambda done: F.flatten(F.transform(done, lambda states: F.slice(states, 2, block))),
        )

    return with_value(items, fold)


def rule_spans(rule: Rule, order: int) -> Column:
    """All matches of a rule in ``text``, leftmost first and without overlap, as sortable spans.

    Each match is taken with the text since the one before it, so lengths add up to positions.
    """
    anchored = rf"\G((?s:.*?))({rule.pattern})"
    groups = [F.regexp_extract_all("text", F.lit(anchored), F.lit(k)) for k in (1, 2, 2 + rule.group)]
    parts = F.arrays_zip(*(g.alias(n) for g, n in zip(groups, ("gap", "hit", "value"))))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    sizes = F.transform(parts, lambda p: F.struct(*(F.char_length(p[n]).alias(n) for n in ("gap", "hit", "value"))))

    def place(before: Column, size: Column) -> Column:
        start = before["end"] + size["gap"]
        return F.struct(start.alias("start"), (start + size["hit"]).alias("end"), (size["value"] >= rule.at_least).alias("valid"))

    places = running(sizes, F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(False).alias("valid")), place)
    spans = F.transform(
        F.filter(places, lambda p: p["valid"]),
        lambda p: F.struct(p["start"].alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), p["end"].alias("end")),
    )
    return F.when(F.col("text").rlike(quick_test(rule)), spans).otherwise(none)


def quick_test(rule: Rule) -> str:
    """A pattern that every text with a valid match has; long runs need their whole length."""
    if rule.group == 0 and rule.at_least and rule.pattern.endswith("]+"):
        fixed = len(re.match(r"\w*", rule.pattern)[0])
        return rule.pattern[:-1] + f"{{{rule.at_least - fixed}}}"
    return rule.pattern


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with a column ``secret_spans``: every match of every rule.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``order``, the rule's
    number. Spans are sorted by start, then rule. Null and empty texts have none. Rows equal in id and
    text are scanned alike. A column of that name is replaced; all others pass unchanged.
    """
    documents = documents.drop("secret_spans")
    packed = documents.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"))
    found = candidates(documents, rules)
    indexed = {rule.kind for rule in rules if all(trigram_query(rule.pattern))}
    joined = with_places(packed, found, "left") if found is not None else packed.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    spans = [
        F.when(F.array_contains("kinds", rule.kind), rule_spans(rule, k)).otherwise(none) if rule.kind in indexed else rule_spans(rule, k)
        for k, rule in enumerate(rules)
    ]
    return joined.select("document.*", F.array_sort(F.concat(*(F.coalesce(s, none) for s in spans))).alias("secret_spans"))


def count_of(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` with ``MASK`` in place of the sorted ``spans``, overlapping ones together.

    Finding a place in a text means counting from its beginning. So the text is first cut into chunks of equal length.
    """

    def masked(chunks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / CHUNK).cast("int")
            around = F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
            return F.substr(F.array_join(around, ""), start - first * CHUNK + 1, end - start)

        def move(before: Column, span: Column) -> Column:
            return F.struct(before["at"].alias("since"), span["start"].alias("start"), F.greatest(before["at"], span["end"]).alias("at"))

        def join(moves: Column) -> Column:
            kept = F.transform(F.filter(moves, lambda m: m["start"] >= m["since"]), lambda m: F.concat(between(m["since"], m["start"]), F.lit(MASK)))
            return F.concat(F.array_join(kept, ""), between(F.element_at(moves, -1)["at"], F.char_length(text)))

        return with_value(running(spans, F.struct(*(F.lit(0).alias(n) for n in ("since", "start", "at"))), move), join)

    return with_value(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)), masked)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The same documents and columns, with every secret replaced by ``MASK``; overlapping ones together.

    Texts without a secret stay as they are, null and empty ones included. Rows equal in id and text are treated alike.
    """
    packed = documents.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"))
    text = F.when(F.size("secret_spans") > 0, without_spans(F.col("text"), F.col("secret_spans"))).otherwise(F.col("text"))
    return scan_secrets(packed).select(*((text if c == "text" else F.col(f"document.`{c}`")).alias(c) for c in documents.columns))
