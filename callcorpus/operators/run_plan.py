"""Planning a scoring run within the quotas of one account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from callcorpus.operators.scoring import KEY
from callcorpus.session import materialize

DAY_MINUTES = 1440


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their place in the whole order, from 1, without sorting them in one task."""
    placed = materialize(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    # The id holds the partition in its upper bits and the place inside it in the lower 33.
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    starts = sizes.select("_part", before.alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("_part", part).join(starts, "_part").select(*rows.columns, place.alias(name))


def plan_scoring_run(pending: DataFrame, catalog: DataFrame) -> DataFrame:
    """folder, file, call_no, minute, model: which model scores each pending key, and when.

    Calls go out in key order, each to the model with most calls left for the day, then for the
    minute, then by ranking and catalog order. As a minute ends only when no model has a call left in it,
    every day offers the same places in the same order; the calls are joined to those places.
    """
    calls = numbered(pending.select(*KEY).distinct(), KEY, "call_no")
    n_calls = calls.count()
    offers = (catalog.where("requests_per_minute > 0 and requests_per_day > 0")
              .select("name", "ranking", "entry_no", F.col("requests_per_minute").cast("long").alias("per_minute"),
                      F.col("requests_per_day").cast("long").alias("per_day"))
              .withColumn("at", F.explode(F.expr(f"sequence(0L, least({DAY_MINUTES}, ceil(per_day / per_minute)) - 1)")))
              .withColumn("day_left", F.expr("per_day - at * per_minute"))
              .withColumn("offered", F.least("per_minute", "day_left")))
    minutes = offers.groupBy("at").agg(F.sum("offered").alias("n"))
    before = F.sum("n").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    a_day = minutes.agg(F.sum("n")).first()[0] or 1
    used = minutes.select("at", before.alias("before")).where(F.col("before") < n_calls)
    places = offers.join(used, "at").withColumn("k", F.explode(F.sequence(F.lit(0), F.least("offered", F.lit(n_calls)) - 1)))
    in_minute = Window.partitionBy("at").orderBy(F.expr("day_left - k").desc(), F.expr("per_minute - k").desc(), "ranking", "entry_no")
    places = places.select("at", F.col("name").alias("model"), (F.col("before") + F.row_number().over(in_minute) - 1).alias("place"))
    return (calls.withColumn("place", (F.col("call_no") - 1) % a_day).join(places, "place")
            .select(*KEY, "call_no", (F.floor((F.col("call_no") - 1) / a_day) * DAY_MINUTES + F.col("at")).alias("minute"), "model"))
