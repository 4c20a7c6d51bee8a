"""Cohort sizes for nested Boolean rules over a definition's concept sets.

A rule such as ``case.cond AND NOT (case.excl.cond OR ctrl.excl.cond)`` is made of terms, AND, OR, NOT and
parentheses. A term is a role followed by ``.cond`` or ``.proc``; it is true for a person with a dated event in
that concept set.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoforge.operators.occurrence import first_dates, on_concepts
from phenoforge.schemas import CONDITION, PROCEDURE, ROLES
from phenoforge.session import sized_lookup

# Every term and the bit that stands for it.
TERMS = {f"{role}.{kind}": 2 * n + bit for n, role in enumerate(ROLES) for bit, kind in enumerate(("cond", "proc"))}
OPERATORS = {"AND", "OR", "NOT", "(", ")"}


class RuleError(ValueError):
    """A rule that is not well formed, or has a term that does not exist."""


def rule_condition(rule: str, held: str = "held") -> Column:
    """The rule as a condition on the bits of column ``held``.

    Spark's own expression grammar gives AND, OR, NOT and parentheses their usual order. Each term is put in
    parentheses, so two terms in a row are an error and not a name or a call.
    """
    parts, depth = [], 0
    for token in re.findall(r"[()]|[^\s()]+", rule):
        if token.upper() in OPERATORS:
            parts.append(token.upper())
            depth += {"(": 1, ")": -1}.get(token, 0)
        elif token in TERMS:
            parts.append(f"(({held} & {1 << TERMS[token]}) <> 0)")
        else:
            raise RuleError(f"Unknown term {token!r} in rule: {rule}")
        if depth < 0:
            break
    if depth or not parts:
        raise RuleError(f"Unbalanced parentheses or no term in rule: {rule}")
    condition = F.expr(f"({' '.join(parts)})")
    try:  # expressions are read when a plan with them is analysed, so an empty one comes first
        SparkSession.active().range(0).select(F.lit(0).alias(held)).where(condition).schema
    except AnalysisException as error:
        raise RuleError(f"Malformed rule: {rule}") from error
    return condition


def held_sets(base: DataFrame, curated: DataFrame, concept_sets: DataFrame) -> DataFrame:
    """``phenotype_id, held, n_persons``: how many base persons have events in exactly the sets of ``held``.

    There are at most as many rows per definition as combinations of terms, and any number of rules can be
    answered from them. Persons without any event are absent.
    """
    sets, _ = sized_lookup(concept_sets.select("phenotype_id", "role", "domain", "concept_id"))
    kind = F.when(F.col("domain") == CONDITION, ".cond").when(F.col("domain") == PROCEDURE, ".proc")
    bits = F.create_map(*(F.lit(v) for term, n in TERMS.items() for v in (term, 1 << n)))
    hits = first_dates(on_concepts(curated, sets)).join(sets, ["domain", "concept_id"])
    per_person = hits.groupBy("person_id", "phenotype_id").agg(F.bit_or(bits[F.concat("role", kind)]).alias("held"))
    return per_person.join(base.select("person_id"), "person_id").groupBy("phenotype_id", "held").agg(F.count(F.lit(1)).alias("n_persons"))


def boolean_rule_cohorts(rules: list[str], defs: DataFrame, base: DataFrame, curated: DataFrame, concept_sets: DataFrame) -> DataFrame:
    """``rule_no`` (from 1), ``phenotype_id, n_persons``: the base persons for whom each rule is true.

    Every rule is checked before anything is computed; a bad one raises :class:`RuleError`.
    """
    conditions = [rule_condition(rule) for rule in rules]
    held, _ = sized_lookup(held_sets(base, curated, concept_sets))
    seen = held.groupBy("phenotype_id").agg(F.sum("n_persons").alias("n_seen"))
    without = defs.select("phenotype_id").join(seen, "phenotype_id", "left").select(
        "phenotype_id", F.lit(0).alias("held"), (F.lit(base.count()) - F.coalesce("n_seen", F.lit(0))).alias("n_persons")
    )
    true_for = [F.sum(F.when(c, F.col("n_persons")).otherwise(0)).alias(str(n)) for n, c in enumerate(conditions, 1)]
    counts = held.unionByName(without).groupBy("phenotype_id").agg(*true_for)
    each = F.array(*(F.struct(F.lit(n).alias("rule_no"), F.col(f"`{n}`").alias("n_persons")) for n in range(1, len(rules) + 1)))
    return counts.select("phenotype_id", F.inline(each)).select("rule_no", "phenotype_id", "n_persons")
