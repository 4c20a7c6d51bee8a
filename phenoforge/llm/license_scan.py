"""Finding licences in texts by ordered signature rules.

The rules are in ``license_rules.txt``: a label, a priority, a keyword and a pattern each. One pass over the
words of a text tells which keywords it has, and only their patterns are tried. A licence's full name contains
shorter names ("GNU Lesser General Public License" has a "General Public License" in it), so a detection
that lies inside another of the same or a stronger priority is dropped. Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoforge.llm.tables import ROW, numbered


@dataclass(frozen=True)
class Rule:
    """``keywords``: every match has one of them as a word. ``always`` keeps matches wherever they lie."""

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str
    always: bool = False


# Phrases that count wherever they stand.
PHRASES = (
    Rule("gpl", 3, ("gnu",), "gnu general public license", True),
    Rule("apache", 3, ("apache",), "apache license", True),
    Rule("cc-by", 3, ("cc",), "cc by", True),
    Rule("mit", 3, ("mit",), "mit license", True),
)
# How far a licence is certain by the priority of its strongest rule.
CERTAINTY = {1: 1.0, 2: 0.9, 3: 0.6}
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
OPENS, CLOSES = "\x01", "\x02"


def read_rules(path: str | Path = Path(__file__).with_name("license_rules.txt")) -> tuple[Rule, ...]:
    lines = [line.split("\t") for line in Path(path).read_text(encoding="utf-8").splitlines() if line and not line.startswith("#")]
    return tuple(Rule(label, int(priority), tuple(keywords.split("|")), pattern) for label, priority, keywords, pattern in lines)


def rule_table(rules: tuple[Rule, ...]) -> Column:
    """The rules as one constant array."""
    return F.array(*(
        F.struct(
            F.lit(order).alias("order"), F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"), F.lit(r.always).alias("always"),
            F.array(*map(F.lit, r.keywords)).alias("keywords"), F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"),
        )
        for order, r in enumerate(rules)
    ))


def matches(line: Column, rule: Column) -> Column:
    """Where a rule matches, as the numbers of its first and last word.

    ``line`` has a space before and after each word. The matches are marked in it, so that one walk over its
    words finds them all, however many there are.
    """
    marked = F.split(F.regexp_replace(line, rule["pattern"], F.lit(f"{OPENS}$0{CLOSES}")), " ")

    def marks(words: Column) -> Column:
        every = F.sequence(F.lit(0), F.size(words) - 1)
        first = F.filter(every, lambda k: F.startswith(F.get(words, k), F.lit(OPENS)))
        last = F.filter(every, lambda k: F.endswith(F.get(words, k), F.lit(CLOSES)))
        return F.transform(F.arrays_zip(first.alias("first"), last.alias("last")), lambda m: F.struct(
            (m["first"] - 1).alias("first"), (m["last"] - 1).alias("last"),  # nothing stands before the first space
            *(rule[c].alias(c) for c in ("priority", "order", "label", "always")),
        ))

    return F.flatten(F.transform(F.array(marked), marks))


def detections(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per detection, and one for each document without any: ``ROW, doc_id, n_words`` and the match."""
    keywords = F.array(*(F.lit(k) for k in sorted({k for rule in rules for k in rule.keywords})))
    line = F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.lower("text"), NO_WORD, " ")), F.lit(" "))
    lines = documents.select(ROW, "doc_id", F.when(F.col("text").isNotNull(), line).otherwise("  ").alias("line"))
    words = F.split("line", " ")
    # An empty text still has one empty word between its two spaces.
    seen = lines.select(ROW, "doc_id", "line", (F.size(words) - 2 - (F.col("line") == "  ").cast("int")).cast("long").alias("n_words"), F.array_intersect(words, keywords).alias("present"))

    def tried(line: Column) -> Column:
        fits = F.filter(rule_table(rules), lambda r: F.arrays_overlap(r["keywords"], "present") & F.rlike(line, r["pattern"]))
        return F.flatten(F.transform(fits, lambda r: matches(line, r)))

    found = F.when(F.size("present") > 0, F.flatten(F.transform(F.array("line"), tried)))
    return seen.select(ROW, "doc_id", "n_words", F.inline_outer(found))


def scan_licenses(documents: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """The licences that every whole text names.

    Words are runs of letters, digits and characters beyond ASCII, in lower case. Returns for every row
    ``doc_id``; ``n_words``; ``n_base``, the places of ``PHRASES``, with ``first_word`` and ``last_word``, the
    numbers (from 0) of the first words of the first and last of them; ``base_labels`` and ``labels``, sorted
    and joined by commas, of the phrases alone and of all detections kept; ``score``, how certain the best of
    them is (0 without any); and ``licenses``, the detections kept: ``first`` and ``last`` word and ``label``.

    Null and empty texts have no words. Of equal detections the rule that comes first stays. Repeated rows come
    out as often as they came in; other columns of ``documents`` are not read.
    """
    rules = PHRASES + (read_rules() if rules is None else rules)
    found = detections(numbered(documents.select("doc_id", "text")), rules)
    before = Window.partitionBy(ROW).orderBy("first", F.desc("last"), "priority", "order").rowsBetween(Window.unboundedPreceding, -1)
    # A detection lies inside an earlier one in this order if that one ends no sooner.
    reach = {p: F.max(F.when(~F.col("always") & (F.col("priority") <= p), F.col("last"))).over(before) for p in sorted({r.priority for r in rules})}
    inside = reduce(lambda rest, p: F.when(F.col("priority") == p, reach[p]).otherwise(rest), reach, F.lit(None).cast("int")) >= F.col("last")
    kept = found.select("*", (F.col("label").isNotNull() & (F.col("always") | ~F.coalesce(inside, F.lit(False)))).alias("kept"))
    certainty = reduce(lambda rest, p: F.when(F.col("priority") == p, CERTAINTY[p]).otherwise(rest), CERTAINTY, F.lit(0.0))

    def listed(condition: str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(F.expr(condition), F.col("label")))), ",")

    return kept.groupBy(ROW).agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.count_if("always").alias("n_base"),
        F.min(F.when(F.col("always"), F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("always"), F.col("first"))).cast("long").alias("last_word"),
        listed("always").alias("base_labels"),
        listed("kept").alias("labels"),
        F.max(F.when(F.col("kept"), certainty).otherwise(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(F.col("kept"), F.struct("first", "last", "label")))).alias("licenses"),
    ).drop(ROW)
