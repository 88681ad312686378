"""Bounded queues: how much waits after every pull, without replaying the pulls one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by_next_poll(times: DataFrame, time_col: str, polls: DataFrame, poll_col: str) -> DataFrame:
    """How many times lie before each poll time and not before the one before it: the poll time and ``arrived``.

    Times at or after the last poll don't count.  Every hour knows the polls in
    it and the first one after it, so each time finds its poll by the hour and
    only counts are shuffled.
    """
    hour = 3_600_000_000
    moments = polls.select(F.unix_micros(poll_col).alias("poll")).distinct()
    own = moments.groupBy(F.floor(F.col("poll") / hour).alias("hour")).agg(F.array_sort(F.collect_list("poll")).alias("polls"))
    arrivals = times.select(F.unix_micros(time_col).alias("at")).withColumn("hour", F.floor(F.col("at") / hour))
    hours = arrivals.select("hour").distinct().join(own, "hour", "full")
    # One row an hour, so a single task can pass the next poll down.
    following = Window.orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    ahead = hours.withColumn("next", F.first(F.col("polls")[0], ignorenulls=True).over(following))
    later = F.get(F.filter("polls", lambda poll: poll > F.col("at")), F.lit(0))
    met = arrivals.join(ahead, "hour").select(F.coalesce(later, F.col("next")).alias("poll")).where("poll is not null")
    return met.groupBy(F.timestamp_micros("poll").alias(poll_col)).agg(F.count(F.lit(1)).alias("arrived"))


def drain(steps: DataFrame, order_by: list[str], arrived: str, capacity: str, chunk: str) -> DataFrame:
    """Add ``waiting`` and ``pulled``: what is left after each step of a queue, and what the step took.

    Each step adds what arrived and takes what waits, up to its capacity.
    ``chunk`` is a column that rises with the order.  A row of steps acts on
    the queue like one step: it adds its net sum and leaves no less than the
    sum above its own lowest point.  So each chunk is summed up by itself, one
    row for each chunk is carried on, and no task sees all steps.
    """
    inside = Window.partitionBy(chunk).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    net = F.col(arrived) - F.col(capacity)
    summed = steps.withColumn("__sum", F.sum(net).over(inside)).withColumn("__low", F.min("__sum").over(inside))
    whole = summed.groupBy(chunk).agg(F.sum(net).alias("__net"), F.min("__sum").alias("__lowest"))
    before = Window.orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    from_start = whole.withColumn("__base", F.coalesce(F.sum("__net").over(before), F.lit(0)))
    carried = from_start.withColumn("__floor", F.coalesce(F.min(F.col("__base") + F.col("__lowest")).over(before), F.lit(0)))
    lowest = F.least(F.lit(0), F.col("__floor"), F.col("__base") + F.col("__low"))
    left = summed.join(carried.select(chunk, "__base", "__floor"), chunk).withColumn(
        "waiting", F.col("__base") + F.col("__sum") - lowest
    )
    # What a step found waiting follows from the same sums without the step itself.
    prior = F.col("__base") + F.col("__sum") - net
    earlier = F.coalesce(F.min("__sum").over(Window.partitionBy(chunk).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = prior - F.least(F.lit(0), F.col("__floor"), F.col("__base") + earlier)
    return left.withColumn("pulled", found + F.col(arrived) - F.col("waiting")).select(*steps.columns, "pulled", "waiting")
