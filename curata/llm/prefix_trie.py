"""A trie over conversations: every distinct beginning once, with what sharing it would save.

Conversations are compared by blocks of turns first.  A digest stands for everything up to a
block's end, so one comparison settles several turns.  Only where different blocks follow the
same beginning are the turns inside them compared, and each distinct block only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.frames import join_groups, stored

#: Turns in a block.
BLOCK = 4
#: Members of a node are listed in ranges of so many ids.
ID_RANGE = 10_000
WORDS = r"[^\x20\x09-\x0D]+"


def running_digest(window) -> Column:
    """128 bits that stand for all turns up to this one: the digests of places and turns, combined."""
    half = lambda seed: F.bit_xor(F.xxhash64("said", "place", F.lit(seed))).over(window)
    return F.struct(half(1).alias("a"), half(2).alias("b"))


def block_rows(turns: DataFrame) -> DataFrame:
    """One row per conversation and block of turns.

    ``before`` and ``after`` stand for all turns up to the block's begin and end, ``turns`` holds the
    running digest and number of words of each of its turns, ``length`` counts the conversation's turns.
    """
    empty = F.lit("")
    role, text = F.coalesce("role", empty), F.coalesce("text", empty)
    said = turns.select("conv_id", "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("said"),
                        F.regexp_count(text, F.lit(WORDS)).alias("words"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "said")
    placed = said.withColumn("place", F.row_number().over(order)).withColumn("length", F.count("*").over(whole))
    so_far = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    turn = F.struct("place", "prefix", "words")
    blocks = (placed.withColumn("prefix", running_digest(so_far))
              .withColumn("before", F.lag("prefix").over(whole.orderBy("place")))
              .groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK).alias("block"), "length")
              .agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.min_by("before", "place").alias("before")))
    start = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    return blocks.withColumn("before", F.coalesce("before", start)).withColumn(
        "after", F.element_at("turns", -1)["prefix"])


def find_firsts(blocks: DataFrame) -> DataFrame:
    """For each distinct block ``after``: its ``members`` and ``firsts``.

    ``firsts`` has for each turn the smallest conversation that shares everything up to it, and the
    length of the longest such conversation.
    """
    distinct = stored(blocks.groupBy("before", "after", F.col("turns.prefix").alias("prefixes")).agg(
        F.min("conv_id").alias("least"), F.max("length").alias("longest"), F.count("*").alias("members")))
    siblings = stored(distinct.groupBy("before").agg(F.count("*").alias("siblings")))
    placed = stored(join_groups(distinct, siblings, "before", "siblings"))
    own = F.struct("least", "longest")
    alone = placed.where("siblings = 1").select("after", "members", F.transform("prefixes", lambda _: own).alias("firsts"))
    # where blocks diverge, each turn's beginning may be shared with some of the siblings
    turns = stored(placed.where("siblings > 1").select("after", "members", "least", "longest",
                                                       F.posexplode("prefixes").alias("at", "prefix")))
    shared = stored(turns.groupBy("prefix").agg(F.min("least").alias("first"), F.max("longest").alias("deepest"),
                                                F.count("*").alias("blocks")))
    refined = join_groups(turns, shared, "prefix", "blocks").groupBy("after", "members").agg(
        F.sort_array(F.collect_list(F.struct("at", F.col("first").alias("least"), F.col("deepest").alias("longest")))).alias("f"))
    return alone.unionByName(refined.select("after", "members", F.transform(
        "f", lambda f: F.struct(f["least"].alias("least"), f["longest"].alias("longest"))).alias("firsts")))


def hash_lists(parts: DataFrame) -> DataFrame:
    """SHA-256 of each node's members, whose ``ids`` come in ranges; no list is ever held as a whole."""
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for frame in frames:
            done = []
            for first, depth, ids in zip(frame["first"], frame["depth"], frame["ids"]):
                if (first, depth) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (first, depth), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["first", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["first", "depth", "ends_sha256"])

    ordered = parts.repartition("first", "depth").sortWithinPartitions("first", "depth", "range")
    return ordered.select("first", "depth", "ids").mapInPandas(hashed, "first long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie; a node is a distinct sequence of first turns (role and text).

    turns: ``conv_id``, ``turn``, ``role``, ``text``, ordered by ``turn`` (null first) and, where that is
    equal, by a digest of the turn; a null role or text is an empty one.  conversations: ``conv_id`` of
    all of them, as some may have no turns.  Rows without conv_id take no part; repeated turns are turns.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns and
    ``parent_conv_id`` the parent's conv_id.  ``n_convs`` counts the conversations, ``n_children`` the
    children, ``n_leaves`` the childless nodes from here down.  ``saved_tokens`` is the number of words
    that need not be repeated, from here down, when each node is stored once.  ``ends_sha256`` is the
    digest of the comma-joined ids of the conversations that end here.  No conversations give no nodes.
    """
    known = conversations.select("conv_id").where("conv_id is not null").distinct()
    blocks = stored(block_rows(turns.where("conv_id is not null")))
    firsts = stored(find_firsts(blocks))
    turn = F.explode(F.arrays_zip("turns", "firsts")).alias("t")
    steps = join_groups(blocks, firsts, "after", "members").select("conv_id", "length", turn).select(
        "conv_id", "length", F.col("t.turns.place").cast("long").alias("depth"), F.col("t.turns.words").cast("long").alias("words"),
        F.col("t.firsts.least").alias("first"), F.col("t.firsts.longest").alias("longest"))
    top = known.agg(F.min("conv_id").alias("first")).crossJoin(
        blocks.agg(F.coalesce(F.max("length"), F.lit(0)).alias("longest")))
    lengths = blocks.where("block = 0").select("conv_id", "length")
    roots = known.join(lengths, "conv_id", "left").crossJoin(F.broadcast(top)).select(
        "conv_id", F.coalesce("length", F.lit(0)).alias("length"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), "first", "longest")

    # Every node belongs to its smallest conversation; from the end, each one counts what it repeats of others
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    owned = F.col("first") == F.col("conv_id")
    paths = stored(steps.unionByName(roots).select(
        "conv_id", "first", "depth", (F.col("depth") == F.col("length")).alias("ends"),
        F.sum(F.when(owned, 0).otherwise(F.col("words"))).over(upwards.rowsBetween(Window.unboundedPreceding, 0)).alias("repeated"),
        F.max(owned & (F.col("depth") == F.col("longest"))).over(upwards.rowsBetween(Window.unboundedPreceding, 0)).alias("leaf"),
        F.coalesce(F.lag(owned).over(upwards), F.lit(False)).alias("begins_child"),
        F.lead("first").over(upwards).alias("parent")))
    nodes = paths.groupBy("first", "depth").agg(
        F.min("parent").alias("parent_conv_id"), F.count("*").alias("n_convs"), F.count_if("begins_child").alias("n_children"),
        F.count_if("leaf").alias("n_leaves"), F.sum("repeated").alias("saved_tokens"))
    ends = paths.where("ends").groupBy("first", "depth", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return nodes.join(hash_lists(ends), ["first", "depth"], "left").select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
