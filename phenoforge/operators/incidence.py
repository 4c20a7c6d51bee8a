"""First case events per year of health record: how often a phenotype starts among those who could still get it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.operators.cohort import Classification
from phenoforge.operators.curate import dated

# Whether persons without evidence belong to a definition's universe.
IN_UNIVERSE_BY_DEFAULT = "NOT (needs_uc OR needs_up)"


def record_spans(curated: DataFrame) -> DataFrame:
    """``person_id, first_date, last_date`` of each person's dated events."""
    return dated(curated).groupBy("person_id").agg(F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))


def in_years(spans: DataFrame) -> DataFrame:
    """One row for each calendar year that a span (``start`` to ``end``, both included) touches, and its ``days`` in it."""
    years = spans.withColumn("year", F.explode(F.sequence(F.year("start"), F.year("end"))))
    first, last = (F.make_date("year", F.lit(month), F.lit(day)) for month, day in ((1, 1), (12, 31)))
    return years.withColumn("days", F.datediff(F.least("end", last), F.greatest("start", first)) + 1)


def case_incidence_by_year(c: Classification, spans: DataFrame) -> DataFrame:
    """Per definition and year: persons and days at risk, first case events, and their rate per 1,000 person-years.

    A member of the universe is at risk from the first to the last day of the own record, but not after the first
    case event. Years in which nobody is at risk have no row. Age limits and exclusions play no part.

    The years of the whole base universe are summed once. Only persons with evidence for a definition can differ
    from that sum: theirs are taken out (weight -1) and added as they are (weight 1).
    """
    totals = (F.sum("weight").alias("n_persons"), F.sum(F.col("weight") * F.col("days")).alias("person_days"))
    whole = spans.select("person_id", F.col("first_date").alias("start"), F.col("last_date").alias("end"), F.lit(1).alias("weight"))
    everybody = in_years(whole.join(c.base.select("person_id"), "person_id", "left_semi")).groupBy("year").agg(*totals)
    usual = c.params.where(IN_UNIVERSE_BY_DEFAULT).select("def_key").crossJoin(F.broadcast(everybody))  # definitions x years

    default = F.expr(IN_UNIVERSE_BY_DEFAULT)
    started = F.col("in_universe") & F.col("first_case_date").isNotNull()
    unusual = c.seen.where((F.col("in_universe") != default) | started).join(spans, "person_id")
    taken_out = F.struct(F.col("first_date").alias("start"), F.col("last_date").alias("end"), (-default.cast("int")).alias("weight"))
    until = F.least("last_date", "first_case_date")  # ignores a null
    added = F.struct(F.col("first_date").alias("start"), until.alias("end"), F.col("in_universe").cast("int").alias("weight"))
    corrected = in_years(unusual.select("def_key", F.inline(F.array(taken_out, added))).where("weight <> 0")).groupBy("def_key", "year").agg(*totals)

    new = c.seen.where(started).groupBy("def_key", F.year("first_case_date").alias("year")).agg(F.count(F.lit(1)).alias("n_new"))
    summed = usual.unionByName(corrected).withColumn("n_new", F.lit(0).cast("bigint"))
    summed = summed.unionByName(new.withColumns({"n_persons": F.lit(0).cast("bigint"), "person_days": F.lit(0).cast("bigint")}))
    counts = summed.groupBy("def_key", "year").agg(*(F.sum(n).alias(n) for n in ("n_persons", "person_days", "n_new")))
    rate = 1000 * F.col("n_new") / (F.col("person_days") / 365.25)
    return counts.where("person_days > 0").join(c.params.select("def_key", "phenotype_id"), "def_key").select(
        "phenotype_id", "year", "n_persons", "person_days", "n_new", rate.alias("rate")
    )
