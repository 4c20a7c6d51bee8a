"""Event matching and per-person summaries over curated, dated events."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoforge.functions.text import ages_between
from phenoforge.operators.curate import dated
from phenoforge.operators.set_hits import hits_by_person, with_set_numbers
from phenoforge.session import sized_lookup


def on_concepts(events: DataFrame, concepts: DataFrame) -> DataFrame:
    """The events on one of ``concepts(domain, concept_id)``: the others need not be shuffled."""
    wanted, _ = sized_lookup(concepts.select("domain", "concept_id").distinct())
    return events.join(wanted, ["domain", "concept_id"], "left_semi")


def person_concept_evidence(curated: DataFrame) -> DataFrame:
    """One row per (domain, person_id, concept_id) with dated events: first and last dates,
    number of records and of distinct dates.

    Two aggregation levels; the first (per date) collapses repeated records of a hot
    person-concept pair map-side before anything is shuffled.
    """
    per_date = dated(curated).groupBy("domain", "person_id", "concept_id", "event_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_date.groupBy("domain", "person_id", "concept_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_dates"),
    )


def first_dates(curated: DataFrame) -> DataFrame:
    """Earliest dated event per (domain, person_id, concept_id): all that classification needs."""
    return dated(curated).groupBy("domain", "person_id", "concept_id").agg(F.min("event_date").alias("first_date"))


def match_events(curated: DataFrame, concept_sets: DataFrame, as_lists: bool = False) -> DataFrame:
    """Distinct (phenotype_id, role, domain, person_id, concept_id, event_date) of dated events
    whose concept lies in the role's expanded set.

    Events are first reduced to distinct (domain, person, concept, date); the concept sets are
    joined as the small side when their measured size allows. With ``as_lists`` each of these events stays one
    row, with the ``set_number`` of every matching set in the list ``set_numbers``.
    """
    days = on_concepts(dated(curated), concept_sets).select("domain", "person_id", "concept_id", "event_date").distinct()
    if as_lists:
        return with_set_numbers(days, concept_sets)
    sets, _ = sized_lookup(concept_sets.select("phenotype_id", "role", "domain", "concept_id"))
    return days.join(sets, ["domain", "concept_id"]).select(
        "phenotype_id", "role", "domain", "person_id", "concept_id", "event_date"
    )


def numbered_sets(concept_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The concept sets with a ``set_number`` for each (phenotype_id, role, domain), and the table of these numbers."""
    keys = ["phenotype_id", "role", "domain"]
    # The window spans the sets of all definitions, which are bounded reference data.
    numbers = concept_sets.select(*keys).distinct().withColumn("set_number", F.row_number().over(Window.orderBy(*keys)))
    numbers, _ = sized_lookup(numbers)
    return concept_sets.join(numbers, keys), numbers


def occurrence_summary(matches: DataFrame, sets: DataFrame, persons: DataFrame) -> DataFrame:
    """Per (phenotype_id, role, domain, person_id): first and last dates, ages at them (null
    without a birth date) and the number of distinct dates.

    ``matches`` are those of :func:`match_events` as lists, ``sets`` the table of their numbers.
    """
    born = persons.select("person_id", F.unix_date("dob").alias("born"))
    summary = hits_by_person(
        matches.join(born, "person_id", "left"),
        "person_id bigint, set_number int, first_day int, last_day int, n_dates bigint, born int",
        _summary_rows,
        about=("born",),
    ).join(sets, "set_number")
    summary = summary.select("*", *(F.date_from_unix_date(day).alias(date) for day, date in (("first_day", "min_date"), ("last_day", "max_date"), ("born", "dob"))))
    return summary.select(
        "phenotype_id",
        "role",
        "domain",
        "person_id",
        "min_date",
        "max_date",
        "n_dates",
        ages_between("dob", "min_date").alias("min_age"),
        ages_between("dob", "max_date").alias("max_age"),
    )


def _summary_rows(person, number, first, last, n_dates, born) -> pa.RecordBatch:
    types = {"person_id": pa.int64(), "set_number": pa.int32(), "first_day": pa.int32(), "last_day": pa.int32(), "n_dates": pa.int64()}
    columns = [pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip((person, number, first, last, n_dates), types.values(), strict=True)]
    return pa.record_batch([*columns, pa.array(born, from_pandas=True).cast(pa.int32())], names=[*types, "born"])
