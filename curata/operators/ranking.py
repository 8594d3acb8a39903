"""1-based positions over a total order, spread over many tasks and without stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that the rows are split into; a power of two.
RANGES = 256
#: Neighbouring rows that are looked at together.
STRETCH = 10_000


def newest_first(timestamp: str) -> list[Column]:
    """Sort keys that put later timestamps first and nulls last."""
    return [F.col(timestamp).isNull(), -F.unix_micros(timestamp)]


def _range_of(key: Column, bounds: Column) -> Column:
    """How many of the sorted ``bounds`` lie below ``key``, by binary search."""
    steps = [RANGES >> i for i in range(1, RANGES.bit_length())]
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when(F.coalesce(F.try_element_at(bounds, at + step) < key, F.lit(False)), at + step)
        .otherwise(at))


def positions(df: DataFrame, order: list[Column], name: str = "position", within: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``order``.

    within: a column; each of its values (null is one of them) is then numbered on its own.

    The keys of a random choice of rows, at most ``RANGES`` - 1 of them, split all rows into
    ranges of similar size.  Each range is numbered by itself and starts where the ranges
    before it end, so neither a large table nor a large group is sorted by one task.  Rows
    with equal keys get different positions in no fixed order.  ``df`` is read three times:
    pass columns that are cheap to compute.
    """
    group = F.col(within) if within else F.lit(0)
    keyed = df.select(F.struct("*").alias("row"), group.alias("group"), F.struct(
        group.alias("k"), *[c.alias(f"k{i}") for i, c in enumerate(order)]).alias("key"))
    draw = F.xxhash64("key")
    bounds = (keyed.groupBy(F.pmod(draw, F.lit(RANGES - 1))).agg(F.min_by("key", draw).alias("bound"))
              .agg(F.array_sort(F.collect_list("bound")).alias("bounds")))
    ranged = keyed.crossJoin(F.broadcast(bounds)).withColumn("range", _range_of(F.col("key"), F.col("bounds"))) \
        .drop("bounds")
    earlier = Window.partitionBy("g").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(F.col("group").alias("g"), F.col("range").alias("r")).count()
              .select("g", "r", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("group", "range").orderBy("key"))
    return (ranged.withColumn("place", place)
            .join(starts, F.col("group").eqNullSafe(F.col("g")) & (F.col("range") == F.col("r")))
            .select("row.*", (F.col("before") + F.col("place")).alias(name)))


def with_previous(df: DataFrame, order: list[Column], value: Column, before: int, name: str, within: str) -> DataFrame:
    """Add ``name``: ``value`` of up to ``before`` rows of the same group ahead in ``order``, then the row's own.

    Every stretch of a group's rows also gets the last rows of the one before it, so a large group is
    worked through in many tasks.  ``value`` must not be null.  ``df`` is read as in ``positions``.
    """
    at = F.col("at")
    first, last = F.floor((at - 1) / STRETCH), F.floor((at - 1 + before) / STRETCH)
    placed = positions(df.select(F.struct("*").alias("row"), F.col(within).alias("group"), value.alias("value"),
                                 F.struct(*order).alias("order")), [F.col("order")], "at", within="group")
    lent = placed.withColumn("own", first).withColumn("stretch", F.explode(F.sequence(first, last)))
    recent = Window.partitionBy("group", "stretch").orderBy("at").rowsBetween(-before, 0)
    return lent.withColumn("values", F.collect_list("value").over(recent)).where("own = stretch") \
        .select("row.*", F.col("values").alias(name))
