"""Rules over the order and distance of a person's events.

A person can have very many records but only so many days. Each operator first folds records into one row per
day (inside the tasks, before any shuffle), so no window, list or join ever sees a person's records all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoforge.operators.occurrence import on_concepts
from phenoforge.operators.curate import dated
from phenoforge.session import sized_lookup


def case_dates(curated: DataFrame, concept_sets: DataFrame, as_lists: bool = False) -> DataFrame:
    """Distinct ``phenotype_id, domain, person_id, event_date`` of events in the case sets.

    With ``as_lists`` each distinct ``domain, concept_id, person_id, event_date`` is one row, with all definitions whose
    case set it is in as the list ``phenotype_ids``.
    """
    sets, _ = sized_lookup(concept_sets.where("role = 'case'").select("phenotype_id", "domain", "concept_id"))
    days = on_concepts(dated(curated), sets).select("domain", "person_id", "concept_id", "event_date").distinct()
    if as_lists:
        listed, _ = sized_lookup(sets.groupBy("domain", "concept_id").agg(F.collect_set("phenotype_id").alias("phenotype_ids")))
        return days.join(listed, ["domain", "concept_id"])
    return days.join(sets, ["domain", "concept_id"]).select("phenotype_id", "domain", "person_id", "event_date").distinct()


# Intervals between two kinds of events ----------------------------------------------------------------

def day_number(date: Column | str) -> Column:
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def day_bin(date: Column | str, days: int) -> Column:
    """Time in pieces of ``days``: two dates at most ``days`` apart lie in the same or in neighbouring pieces."""
    return F.floor(day_number(date) / days)


def procedures_around_diagnosis(cases: DataFrame, case_days: DataFrame, procedures: DataFrame, days: int = 90) -> DataFrame:
    """Per definition and procedure: the cases that had it within ``days`` after or before a diagnosis, or on its day.

    ``case_days`` are the dates of :func:`case_dates`, best as lists; only conditions count as diagnoses. Few procedures are
    near a diagnosis, so these are found first and only they are matched with definitions.
    """
    if "phenotype_ids" not in case_days.columns:
        case_days = case_days.withColumn("phenotype_ids", F.array("phenotype_id"))
    # The range join is an equality join on the bin: each diagnosis lies in its own and in both neighbouring bins.
    bins = F.sequence(day_bin("event_date", days) - 1, day_bin("event_date", days) + 1)
    diagnoses = case_days.where("domain = 'Condition'").select("person_id", F.col("event_date").alias("diagnosed"), "phenotype_ids", F.explode(bins).alias("bin"))
    had = dated(procedures).select("person_id", "concept_id", "event_date").distinct().withColumn("bin", day_bin("event_date", days))
    near = had.join(diagnoses, ["person_id", "bin"]).withColumn("later", F.datediff("event_date", "diagnosed")).where(F.abs("later") <= days)
    per_person = near.select("person_id", "concept_id", "later", F.explode("phenotype_ids").alias("phenotype_id")).groupBy("phenotype_id", "concept_id", "person_id").agg(
        F.bool_or(F.col("later") > 0).alias("after"), F.bool_or(F.col("later") < 0).alias("before"), F.bool_or(F.col("later") == 0).alias("same_day")
    )
    per_case = per_person.join(cases.select("phenotype_id", "person_id"), ["phenotype_id", "person_id"])
    counts = [F.count_if(c).alias(f"n_{c}") for c in ("after", "before", "same_day")]
    return per_case.groupBy("phenotype_id", F.col("concept_id").alias("procedure_concept_id")).agg(*counts)


# Repeats ------------------------------------------------------------------------------------------------

def spaced_dates(dates: Column | str, days: int) -> Column:
    """How many of the ascending ``dates`` can be chosen so that any two are at least ``days`` apart.

    Taking each date as soon as it is far enough from the last one taken gives the most.
    """
    start = F.struct(F.lit(None).cast("date").alias("last"), F.lit(0).cast("bigint").alias("n"))

    def take(chosen: Column, date: Column) -> Column:
        far = chosen["last"].isNull() | (F.datediff(date, chosen["last"]) >= days)
        return F.when(far, F.struct(date.alias("last"), (chosen["n"] + 1).alias("n"))).otherwise(chosen)

    return F.aggregate(dates, start, take, lambda chosen: chosen["n"])


def repeat_confirmed_cases(cases: DataFrame, case_days: DataFrame, days: int = 30) -> DataFrame:
    """Per case: its distinct case dates, how many of them are ``days`` apart, and the first that confirms the first."""
    lists = case_days.groupBy("phenotype_id", "person_id").agg(F.array_sort(F.collect_set("event_date")).alias("dates"))
    confirmed = F.filter("dates", lambda d: F.datediff(d, F.get("dates", F.lit(0))) >= days)
    return cases.select("phenotype_id", "person_id").join(lists, ["phenotype_id", "person_id"]).select(
        "phenotype_id",
        "person_id",
        F.size("dates").cast("bigint").alias("n_dates"),
        spaced_dates("dates", days).alias("n_spaced"),
        F.get(confirmed, F.lit(0)).alias("confirmed_date"),
    )


# What was last known ---------------------------------------------------------------------------------------

def last_known(days: DataFrame, facts: DataFrame, fact: str) -> DataFrame:
    """For each of the distinct ``days(person_id, day)``, the ``fact`` of the latest earlier or equal day.

    ``facts`` has ``person_id, day`` and the struct column ``fact``, one row per person and day. The two are merged in order
    and the last fact is carried forward; a day before the first fact gets null.
    """
    asked = days.select("person_id", "day", F.lit(None).cast(facts.schema[fact].dataType).alias(fact), F.lit(True).alias("asked"))
    merged = facts.select("person_id", "day", fact, F.lit(False).alias("asked")).union(asked)
    so_far = Window.partitionBy("person_id").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, 0)
    return merged.select("person_id", "day", "asked", F.last(fact, ignorenulls=True).over(so_far).alias(fact)).where("asked").drop("asked")


def procedure_indications(procedures: DataFrame, conditions: DataFrame) -> DataFrame:
    """Every dated procedure with the person's latest condition on or before that day.

    Of several conditions on the latest day, the one with the highest occurrence id counts. Both inputs have the
    shared event shape.
    """
    indication = F.struct("occurrence_id", "concept_id", "event_date")
    facts = dated(conditions).groupBy("person_id", F.col("event_date").alias("day")).agg(F.max_by(indication, "occurrence_id").alias("indication"))
    done = dated(procedures).withColumn("day", F.col("event_date"))
    found = last_known(done.select("person_id", "day").distinct(), facts, "indication")
    return done.join(found, ["person_id", "day"], "left").select(
        F.col("occurrence_id").alias("procedure_occurrence_id"),
        "person_id",
        F.col("concept_id").alias("procedure_concept_id"),
        F.col("event_date").alias("procedure_date"),
        F.col("indication.occurrence_id").alias("condition_occurrence_id"),
        F.col("indication.concept_id").alias("condition_concept_id"),
        F.col("indication.event_date").alias("condition_start_date"),
        F.datediff("event_date", "indication.event_date").alias("days_since"),
    )


# Eras --------------------------------------------------------------------------------------------------------

def condition_eras(conditions: DataFrame, gap: int = 30) -> DataFrame:
    """Runs of a person's records of one concept in which no gap exceeds ``gap`` days.

    ``conditions`` has the shared event shape and ``condition_end_date``; an absent end, or one before the start,
    counts as the start.
    """
    end = F.greatest("event_date", "condition_end_date")  # ignores a null
    starts = dated(conditions).groupBy("person_id", "concept_id", "event_date").agg(F.max(end).alias("end"), F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy("person_id", "concept_id").orderBy("event_date")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.datediff("event_date", reached) > gap, F.lit(True))
    numbered = starts.withColumn("opens", opens.cast("int")).withColumn("era", F.sum("opens").over(ordered))
    return numbered.groupBy("person_id", F.col("concept_id").alias("condition_concept_id"), "era").agg(
        F.min("event_date").alias("era_start_date"), F.max("end").alias("era_end_date"), F.sum("n").alias("n_records")
    ).drop("era")
