"""Helpers shared by the operators: stored intermediate tables, ranks and components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from curata.session import checkpoint_dir

#: Sorts that share the rows of one group when they are ranked: so many at least, and one for each RANK_ROWS of all rows.
RANK_SALTS, RANK_ROWS = 64, 100_000
#: Frees the disk of a query's shuffles as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: A group is a hub when it has more than one in this many rows.
HUB_SHARE = 1000
#: Size of the table by which ``likely_among`` drops rows; each entry has 64 bits.
FILTER_SLOTS = 1 << 17


def stored(df: DataFrame, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, know the table's real
    size, and do not repeat the work behind it.  What was shuffled on the way is no longer needed.
    codec: how the files are compressed; "zstd" takes more time and less disk.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=codec)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def rank_within(rows: DataFrame, group: str, order: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``, the gapless position from 0 of each row among the rows of its ``group``.

    The order is by a hash of ``order`` and then by ``order`` itself, so that a group with
    a large part of all rows is numbered by many tasks instead of one, more of them the more rows
    there are.  Rows that repeat exactly get positions of their own.  ``rows`` is read several
    times: pass a stored table.
    """
    salts = max(RANK_SALTS, rows.count() // RANK_ROWS)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (salted.groupBy(F.col(group).alias("_group"), F.col("_salt").alias("_part")).count()
              .select("_group", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order))
    return (salted.withColumn("_place", place)
            .join(before, (F.col(group) == F.col("_group")) & (F.col("_salt") == F.col("_part")))
            .withColumn(name, F.col("_before") + F.col("_place") - 1)
            .drop("_salt", "_group", "_part", "_before", "_place"))


def likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` occurs in ``keys``, and a few others whose key has the same hash.

    Before a join that needs few of many long rows, this keeps the others from being shuffled.  What is
    sent to every task has a fixed size at most; with very many keys, more of the other rows pass.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_SLOTS))
    bit = F.pmod(F.xxhash64(key, F.lit(1)), F.lit(64)).cast("int")
    bits = keys.groupBy(slot.alias("_slot")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    return rows.join(F.broadcast(bits), slot == F.col("_slot")).where(F.getbit("_bits", bit) == 1).select(*rows.columns)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Add the columns of ``groups``, one row per ``key``, to the ``rows`` of each group.

    size: the column of ``groups`` that counts a group's rows.  Groups with more than one in
    ``HUB_SHARE`` of all rows are sent to every task, so that their rows stay where they are.
    There are under ``HUB_SHARE`` of them, and together they are no larger than as many
    average rows.  Both tables are read twice: pass stored ones.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    is_hub = F.col(size) * HUB_SHARE > total
    hubs = F.broadcast(groups.where(is_hub))
    return rows.join(hubs, key).unionByName(
        rows.join(hubs.select(key), key, "left_anti").join(groups.where(~is_hub), key))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Alternates two steps that pull each node's neighbours towards its smallest one until
    every component is a star around its smallest node.  Each round is one table in the
    checkpoint folder; the number of rounds grows with the logarithm of the longest chain.
    A node's links are joined with its smallest neighbour, and Spark splits that join where a
    node has very many; they are never gathered.
    """
    def towards(far: DataFrame) -> DataFrame:
        """far: (u, v) rows; each v and u itself is linked with the smallest node beside u."""
        least = far.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return far.join(least, "u")

    edges, known = watched(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while known != before:
        before = known
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = towards(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        pair = lambda node: F.struct(F.col(node).alias("a"), F.col("m").alias("b"))
        edges, known = watched(towards(large).select(F.explode(F.array(pair("v"), pair("u"))).alias("e")).select("e.a", "e.b"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def watched(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Store the distinct links between different nodes; also returns what tells them from other links."""
    seen = Observation()
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    edges = stored(links.where("a <> b").distinct().observe(seen, F.count(F.lit(1)).alias("links"), total.alias("total")))
    return edges, tuple(seen.get.values())
