"""Small summaries of single days that answer questions about any range of days.

A day's summary holds its number of rows, a theta sketch of its clients and
its response sizes counted in classes.  Sketches can be united and
intersected, and classes can be added up, so a range of days needs only the
summaries of its days.  Size classes grow by a constant factor: the value given for a
class is within ``SIZE_ERROR`` of every size in it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import timefmt

#: Largest relative error of a size percentile.
SIZE_ERROR = 0.01
GROWTH = (1 + SIZE_ERROR) / (1 - SIZE_ERROR)
#: 2**15 sketch entries (256 KB a day at most): exact below that many clients, standard error 0.6% above.
SKETCH_BITS = 15
#: Classes of 0 and of infinite sizes; no finite double has a class this far out.
ZERO_CLASS, INFINITE_CLASS = 0, 1_000_000
#: Shift that keeps the classes of sizes below 1 above the class of 0.
CLASS_SHIFT = 100_000


def size_class(kb: Column) -> Column:
    """The class of a size: ordered as the sizes are, with negative sizes below 0."""
    magnitude = F.ceil(F.log(F.abs(kb)) / math.log(GROWTH)) + CLASS_SHIFT
    bounded = F.when(F.abs(kb) == F.lit(float("inf")), F.lit(INFINITE_CLASS)).otherwise(magnitude)
    return F.when(kb == 0, F.lit(ZERO_CLASS)).otherwise(bounded * F.signum(kb)).cast("int")


def class_size(of: Column) -> Column:
    """The size that stands for a class."""
    exponent = F.abs(of) - CLASS_SHIFT
    size = F.pow(F.lit(GROWTH), exponent) * (2 / (1 + GROWTH))
    bounded = F.when(F.abs(of) == INFINITE_CLASS, F.lit(float("inf"))).otherwise(size)
    return F.when(of == ZERO_CLASS, F.lit(0.0)).otherwise(bounded * F.signum(of))


def summarise_days(cleansed: DataFrame) -> DataFrame:
    """One row per day: day, count_of_records, clients (a sketch) and sizes (rows by size class).

    Rows without a time are left out, as are NULL clients and NULL and NaN
    sizes.  Clients are sketched by hash, so that the empty address is one of
    them.  Each task reduces its rows to one sketch and some hundred classes
    per day before the shuffle.
    """
    kb = F.nanvl(F.col("size_in_kb"), F.lit(None).cast("double"))
    rows = cleansed.where(F.col("datetime").isNotNull()).select(
        timefmt.day_of(F.col("datetime")).alias("day"),
        F.when(F.col("client_ip").isNotNull(), F.xxhash64("client_ip")).alias("client"),
        size_class(kb).alias("class"),
    )
    clients = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("count_of_records"), F.theta_sketch_agg("client", SKETCH_BITS).alias("clients")
    )
    sizes = (
        rows.groupBy("day", "class").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("class").isNotNull())
        .groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("sizes"))
    )
    return clients.join(sizes, "day", "left").select(
        "day", "count_of_records", "clients", F.coalesce("sizes", F.create_map().cast("map<int,bigint>")).alias("sizes")
    )


def _sizes_so_far(summaries: DataFrame) -> DataFrame:
    """Per day, for each size class in order: the rows of that class or smaller on that day or before.

    The classes of all days form one short list; every day gets a sum for each.
    """
    classes = summaries.select(F.explode(F.map_keys("sizes")).alias("class")).agg(F.collect_set("class")).scalar()
    grid = summaries.select("day", "sizes", F.explode(classes).alias("class")).withColumn("n", F.element_at("sizes", F.col("class")))
    earlier_days = Window.partitionBy("class").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    smaller = Window.partitionBy("day").orderBy("class").rowsBetween(Window.unboundedPreceding, 0)
    sums = grid.withColumn("n", F.coalesce(F.sum("n").over(earlier_days), F.lit(0))).withColumn("n", F.sum("n").over(smaller))
    return sums.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("class", "n"))).alias("so_far"))


def date_range_report(summaries: DataFrame) -> DataFrame:
    """Requests, distinct and returning clients and size percentiles for every range between two summarised days.

    Reads the summaries only.  Ranges that start on the same day share one
    running union of sketches and one running total; size counts of a range
    are the difference of two running sums.
    """
    sums = _sizes_so_far(summaries)
    days = summaries.select("day", "count_of_records", "clients").join(sums, "day", "left")
    before = Window.orderBy("day")  # one row per day of the log
    days = days.withColumn("before", F.lag("so_far").over(before))
    last_of_log = summaries.agg(F.max("day")).scalar()
    first = days.select(
        F.col("day").alias("first_day"), F.col("clients").alias("first_clients"), "before",
        F.explode(F.sequence("day", last_of_log)).alias("last_day"),
    )
    since_first = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (
        first.join(days.withColumnRenamed("day", "last_day").drop("before"), "last_day")
        .withColumn("n_records", F.sum("count_of_records").over(since_first))
        .withColumn("all_clients", F.theta_union_agg("clients", SKETCH_BITS).over(since_first))
    )
    nothing = F.transform("so_far", lambda x: F.struct(x["class"].alias("class"), F.lit(0).cast("bigint").alias("n")))
    in_range = F.zip_with(
        "so_far", F.coalesce("before", nothing), lambda now, then: F.struct(now["class"].alias("class"), (now["n"] - then["n"]).alias("n"))
    )
    sized = F.coalesce(F.element_at("in_range", -1)["n"], F.lit(0))

    def percentile(per_cent: int) -> Column:
        rank = F.ceil(sized * per_cent / 100)
        reached = F.filter("in_range", lambda x: x["n"] >= rank)
        return F.when(sized > 0, class_size(F.get(reached, F.lit(0))["class"]))

    returning = F.theta_sketch_estimate(F.theta_intersection("first_clients", "clients"))
    return ranges.withColumn("in_range", F.when(F.size("so_far") > 0, in_range)).select(
        "first_day",
        "last_day",
        F.col("n_records").alias("count_of_records"),
        F.theta_sketch_estimate("all_clients").cast("double").alias("n_clients_est"),
        returning.cast("double").alias("n_returning_est"),
        percentile(50).alias("median_kb"),
        percentile(95).alias("p95_kb"),
    )
