"""Cohort algebra for every definition at once: universe, case and control selection, status.

For one definition, with ``hit(role)`` the persons with a dated event whose concept lies in the
role's expanded set (either domain unless stated)::

    U        = B, minus persons lacking a universe Condition hit when universe Condition seeds
               exist, minus those lacking a universe Procedure hit when Procedure seeds exist,
               minus hit(universe.excl)
    age(p)   = whole days from birth to p's first case event / 365.25
    cases    = {p in U and hit(case): age non-null, min_age or 0 <= age <= max_age or inf}
               minus hit(case.excl)
    controls = U - hit(case) - hit(ctrl.excl)
    status   = 1 for cases, 0 for controls, null for everyone else in B

Plan. Evidence is sparse: events are reduced to the first date per (domain, person, concept),
joined to the concept sets, and folded in the person's task into one map from definitions to five flags and
the first case date. A person without evidence for a definition gets
the same label as every other such person. So counts need only the pairs with evidence and the number
of base persons, and the matrix is read off each person's map. The dense persons x definitions table is
generated, inside the tasks, only for results that consist of those pairs; it is never shuffled here.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoforge.functions.text import ages_between
from phenoforge.operators.concepts import concept_seeds, expand_concept_sets
from phenoforge.operators.definitions import TYPED_COLUMNS
from phenoforge.operators.occurrence import first_dates, on_concepts
from phenoforge.operators.set_hits import hits_by_person, with_set_numbers
from phenoforge.schemas import CONDITION, PROCEDURE
from phenoforge.session import DEFAULT_BROADCAST_ROWS, cut_lineage, sized_lookup


def keyed_definitions(defs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Attach ``def_key``: contiguous 0..D-1 in definition order.

    The ordering window spans all definitions, which are bounded reference data (their count is
    checked by :func:`classify` before anything is broadcast).
    """
    # Row numbers repeat from sheet to sheet: the id settles ties, so that every evaluation of this
    # window gives a definition the same key.
    order = [*(order or ["ordinal"]), "phenotype_id"]
    return defs.withColumn("def_key", (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))


def every_key(rows: DataFrame, hits: Column, n: int) -> DataFrame:
    """Repeat each row for every ``def_key`` from 0 to ``n - 1``, with its value in the map ``hits`` as ``hit``, or null.

    Keys between two entries of the map come as one range, so the map is not searched for each of them.
    """
    keys = F.coalesce(F.array_sort(F.map_keys(hits)), F.array().cast("array<bigint>"))
    starts, ends = F.concat(F.array(F.lit(-1).cast("bigint")), keys), F.concat(keys, F.array(F.lit(n).cast("bigint")))
    between = F.filter(F.arrays_zip(starts.alias("low"), ends.alias("high")), lambda r: r["high"] - r["low"] > 1)
    gaps = F.transform(between, lambda r: F.struct((r["low"] + 1).alias("low"), (r["high"] - 1).alias("high"), F.lit(False).alias("found")))
    found = F.transform(keys, lambda k: F.struct(k.alias("low"), k.alias("high"), F.lit(True).alias("found")))
    ranges = rows.withColumn("hits", hits).select("*", F.inline(F.concat(gaps, found)))
    ranges = ranges.withColumn("hit", F.when(F.col("found"), F.element_at("hits", F.col("low"))))
    return ranges.select(*rows.columns, "hit", F.explode(F.sequence("low", "high")).alias("def_key"))


@dataclass
class Classification:
    """Every base person's evidence for every definition, and the tables of labels read off it.

    All tables have the same columns: the person's, the definition's, and for each pair the steps of the
    classification up to ``status``. After a comparison, each step also has a ``before_`` column.
    """

    base: DataFrame
    persons: DataFrame
    params: DataFrame
    seeds: DataFrame
    concept_sets: DataFrame
    n_definitions: int

    @property
    def dense(self) -> DataFrame:
        """One row for every definition and base person.

        Only pairs with evidence are labelled one by one, so no person's map is searched for each definition.
        """
        last_key = F.lit(max(self.n_definitions, 1) - 1).cast("bigint")
        found = [F.coalesce(F.map_keys(maps), F.array().cast("array<bigint>")) for maps, _ in self._maps]
        others = F.array_except(F.sequence(F.lit(0).cast("bigint"), last_key), F.concat(*found))
        expanded = self.persons.select("*", F.explode(others).alias("def_key")).drop("ev", "ev_before")
        labels = self.without_evidence
        steps = [c for c in labels.columns if c not in self.params.columns]
        labels = labels.select("*", *(F.col(c).alias(prefix + c) for _, prefix in self._maps if prefix for c in steps))
        return expanded.join(F.broadcast(labels), "def_key").unionByName(self.seen)

    @property
    def seen(self) -> DataFrame:
        """The pairs for which the person has any evidence."""
        if len(self._maps) == 1:
            hits = F.transform_values("ev", lambda _, now: F.struct(now.alias("ev")))
        else:
            both = (F.coalesce(maps, F.create_map().cast(self.persons.schema[maps].dataType)) for maps, _ in self._maps)
            hits = F.map_zip_with(*both, lambda _, now, before: F.struct(now.alias("ev"), before.alias("ev_before")))
        pairs = self.persons.select("*", F.explode(hits).alias("def_key", "hit")).join(self.params, "def_key")
        for maps, prefix in self._maps:
            pairs = _label(pairs, F.col("hit")[maps], prefix)
        return pairs.drop("ev", "ev_before", "hit")

    @property
    def without_evidence(self) -> DataFrame:
        """One row per definition: the label of every person who has no evidence for it."""
        nothing = F.lit(None).cast(self.persons.schema["ev"].dataType.valueType)
        return _label(self.params.withColumn("dob", F.lit(None).cast("date")), nothing, "").drop("dob")

    @property
    def with_case_event(self) -> DataFrame:
        return self.seen.where("first_case_date is not null")

    @property
    def status(self) -> DataFrame:
        return self.dense.select("ordinal", "phenotype_id", "person_id", "ancestry", "status")

    @property
    def _maps(self) -> list[tuple[str, str]]:
        return [(maps, prefix) for maps, prefix in (("ev", ""), ("ev_before", "before_")) if maps in self.persons.columns]


# What a hit on a concept set says about its definition. Case events come last, as the only ones whose date counts.
EVIDENCE_KINDS = {"uc": "role = 'universe' and domain = 'Condition'", "up": "role = 'universe' and domain = 'Procedure'",
                  "ue": "role = 'universe.excl'", "cx": "role = 'case.excl'", "kx": "role = 'ctrl.excl'", "case": "role = 'case'"}


def evidence_by_person(curated: DataFrame, sets_keyed: DataFrame, name: str = "ev") -> DataFrame:
    """One row per person with any evidence: a map from ``def_key`` to five hit flags and the first case date.

    A person's map holds at most one entry per definition, so its size is bounded by the number
    of definitions however many events the person has.
    """
    kind = F.expr(f"case {' '.join(f'when {rule} then {k}' for k, rule in enumerate(EVIDENCE_KINDS.values()))} end")
    numbered = sets_keyed.select("domain", "concept_id", (F.col("def_key") * len(EVIDENCE_KINDS) + kind).alias("set_number"))
    first = first_dates(on_concepts(curated, sets_keyed)).withColumnRenamed("first_date", "event_date")
    flags = ", ".join(f"{flag}: boolean" for flag in EVIDENCE_KINDS if flag != "case")
    schema = f"person_id bigint, {name} map<bigint, struct<{flags}, first_case_date: date>>"
    return hits_by_person(with_set_numbers(first, numbered), schema, partial(_evidence_maps, name))


def _evidence_maps(name: str, person: np.ndarray, number: np.ndarray, first: np.ndarray, *_: np.ndarray) -> pa.RecordBatch:
    """The rows of :func:`evidence_by_person`, from hits ordered by person, definition and kind."""
    key, kind = np.divmod(number, len(EVIDENCE_KINDS))
    new_person = np.append(True, person[1:] != person[:-1])
    starts = np.flatnonzero(new_person | np.append(True, key[1:] != key[:-1]))
    last = np.append(starts[1:], len(key)) - 1
    kinds = np.bitwise_or.reduceat(1 << kind, starts)
    *flags, case = (kinds >> k & 1 == 1 for k in range(len(EVIDENCE_KINDS)))
    case_date = pa.array(first[last].astype(np.int32), mask=~case).cast(pa.date32())
    names = [*(flag for flag in EVIDENCE_KINDS if flag != "case"), "first_case_date"]
    evidence = pa.StructArray.from_arrays([*map(pa.array, flags), case_date], names=names)
    firsts = np.flatnonzero(new_person[starts])
    maps = pa.MapArray.from_arrays(pa.array(np.append(firsts, len(starts)).astype(np.int32)), pa.array(key[starts].astype(np.int64)), evidence)
    return pa.record_batch([pa.array(person[starts][firsts]), maps], names=["person_id", name])


def definition_params(keyed: DataFrame, seeds: DataFrame, carry: list[str]) -> DataFrame:
    """Per definition: key, order, id, carried columns, universe requirements and age bounds.

    A universe rule applies when the role has resolved seeds in that domain, not when its raw
    lists are non-empty: unmapped ICD codes alone impose nothing, an unknown id empties it.
    """
    needs = seeds.where(F.col("role") == "universe").groupBy("phenotype_id").agg(
        F.bool_or(F.col("domain") == CONDITION).alias("needs_uc"),
        F.bool_or(F.col("domain") == PROCEDURE).alias("needs_up"),
    )
    return keyed.join(needs, "phenotype_id", "left").select(
        "def_key",
        "ordinal",
        "phenotype_id",
        *carry,
        F.coalesce("needs_uc", F.lit(False)).alias("needs_uc"),
        F.coalesce("needs_up", F.lit(False)).alias("needs_up"),
        F.coalesce("case_min_age", F.lit(0.0)).alias("lo"),
        F.coalesce("case_max_age", F.lit(float("inf"))).alias("hi"),
    )


def classify(
    defs: DataFrame,
    base: DataFrame,
    curated: DataFrame,
    crosswalk: DataFrame,
    condition_descendants: DataFrame,
    procedure_descendants: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    compare_curated: DataFrame | None = None,
    keep_evidence: bool = False,
) -> Classification:
    """Classify every person of ``base`` for every definition of ``defs`` in one plan.

    ``defs`` needs ``ordinal`` (definition order, unique), ``phenotype_id`` and the typed list
    and age columns; extra columns (such as ``sheet_name``) are carried to the output.
    ``base`` needs ``person_id``, ``ancestry``, ``sex_at_birth`` and ``dob``; any other base
    columns are carried too. ``curated`` holds the current standard events of both domains in
    the shared shape. With ``compare_curated``, a second labelling from those events is added as
    ``status_before`` in the same pass, so two snapshots are compared without joining two dense
    tables. With ``keep_evidence`` the evidence of each person is stored first, by ascending id: reading
    the result several times then reads the events once.
    """
    keyed = keyed_definitions(defs)
    seeds = concept_seeds(keyed, crosswalk)
    sets = expand_concept_sets(seeds, condition_descendants, procedure_descendants)

    key_of = keyed.select("phenotype_id", "def_key")
    sets_keyed, _ = sized_lookup(
        sets.join(sized_lookup(key_of, max_broadcast_rows)[0], "phenotype_id").select("def_key", "role", "domain", "concept_id"),
        max_broadcast_rows,
    )
    carry = [c for c in defs.columns if c not in TYPED_COLUMNS and c != "ordinal"]
    params, n_defs = sized_lookup(definition_params(keyed, seeds, carry), max_broadcast_rows)

    persons = base.join(evidence_by_person(curated, sets_keyed, "ev"), "person_id", "left")
    if compare_curated is not None:
        persons = persons.join(evidence_by_person(compare_curated, sets_keyed, "ev_before"), "person_id", "left")
    if keep_evidence:
        persons = cut_lineage(persons.orderBy("person_id"))
    return Classification(base=base, persons=persons, params=params, seeds=seeds, concept_sets=sets, n_definitions=n_defs)


def _flag(e: Column, name: str) -> Column:
    return F.coalesce(e.getField(name), F.lit(False))


def label_steps(e: Column, definition: Callable[[str], Column]) -> dict[str, Column]:
    """The steps up to ``status`` from the evidence ``e`` of a person (null is no hit) and a definition's values."""
    included = ~(definition("needs_uc") & ~_flag(e, "uc")) & ~(definition("needs_up") & ~_flag(e, "up"))
    first_case = e.getField("first_case_date")
    age = ages_between(F.col("dob"), first_case)
    age_ok = F.coalesce(age.isNotNull() & (age >= definition("lo")) & (age <= definition("hi")), F.lit(False))
    in_universe = included & ~_flag(e, "ue")
    case_excl, ctrl_excl = _flag(e, "cx"), _flag(e, "kx")
    status = (
        F.when(~in_universe, F.lit(None))
        .when(first_case.isNull(), F.when(ctrl_excl, F.lit(None)).otherwise(F.lit(0)))
        .when(~case_excl & age_ok, F.lit(1))
        .otherwise(F.lit(None))
        .cast("int")
    )
    return {
        "included": included,
        "in_universe": in_universe,
        "first_case_date": first_case,
        "age": age,
        "age_ok": age_ok,
        "case_excl": case_excl,
        "ctrl_excl": ctrl_excl,
        "status": status,
    }


def _label(pairs: DataFrame, e: Column, prefix: str) -> DataFrame:
    """Add the steps of each pair, their names behind ``prefix``."""
    return pairs.select("*", *(step.alias(prefix + name) for name, step in label_steps(e, F.col).items()))


# Selections from the classification: what needs a case event comes from the sparse pairs.

def phenotype_universe(c: Classification) -> DataFrame:
    return c.dense.where("in_universe").select("phenotype_id", "person_id")


def case_candidates(c: Classification) -> DataFrame:
    return c.with_case_event.where("in_universe").select(
        "phenotype_id", "person_id", "first_case_date"
    )


def control_candidates(c: Classification) -> DataFrame:
    return c.dense.where(F.col("in_universe") & F.col("first_case_date").isNull()).select("phenotype_id", "person_id")


def age_at_first_case_event(c: Classification) -> DataFrame:
    return c.with_case_event.where("in_universe").select(
        "phenotype_id", "person_id", "first_case_date", "age"
    )


def phenotype_cases(c: Classification) -> DataFrame:
    return c.with_case_event.where(F.col("status") == 1).select("phenotype_id", "person_id", "age")


def phenotype_controls(c: Classification) -> DataFrame:
    return c.dense.where(F.col("status") == 0).select("phenotype_id", "person_id")


def phenotype_status(c: Classification) -> DataFrame:
    return c.dense.select("phenotype_id", "person_id", "status")
