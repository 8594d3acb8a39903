"""Exact duplicates found by recipes: every text as the ordered list of its chunks' identifiers.

Chunks end where the content says so, so a passage that many texts share gives the same chunks
in each of them.  A chunk's content moves once, to check that no other content has its
identifier; after that, texts are compared by their short lists of identifiers alone.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.llm.frames import join_groups, stored

#: A chunk may end after any WINDOW bytes whose hash is below CUT_BELOW: one place in 2,048.
WINDOW, CUT_BELOW = 32, 1 << 21
#: Bytes in a chunk; the last one of a text may be shorter.
LEAST, MOST = 512, 16_384
#: Bytes that are hashed at a time.
STRETCH = 1 << 20
#: A well mixed number for every byte value.
MIXED = np.uint32(0x9E3779B1) * (np.arange(1, 257, dtype=np.uint32) ** 2 + np.uint32(0x85EBCA6B))


def possible_ends(text: np.ndarray) -> np.ndarray:
    """Places in ``text`` (its bytes) where a chunk may end, in order."""
    found = [np.zeros(0, np.int64)]
    for begin in range(0, len(text), STRETCH):
        lead = min(begin, WINDOW - 1)
        rolled = MIXED[text[begin - lead:begin + STRETCH]]
        reach = 1
        while reach < WINDOW:  # each step doubles the bytes behind a hash
            rolled[reach:] += rolled[:-reach] << np.uint32(reach)
            reach *= 2
        found.append(np.flatnonzero(rolled[lead:] < CUT_BELOW) + begin + 1)
    return np.concatenate(found)


def cut(text: bytes) -> list[bytes]:
    """The chunks of ``text``; joined, they are the text again.  An empty text has none."""
    ends = possible_ends(np.frombuffer(text, np.uint8)) if len(text) > LEAST else ()
    chunks, begin = [], 0
    while begin < len(text):
        at = np.searchsorted(ends, begin + LEAST)
        end = min(begin + MOST, int(ends[at]) if at < len(ends) else len(text))
        chunks.append(text[begin:end])
        begin = end
    return chunks


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def chunks_of(texts: pa.Array) -> pa.Array:
    return pa.array([cut(text) for text in texts.to_pylist()], pa.list_(pa.binary()))


def keyed_digest(content: Column, key: int) -> Column:
    """128 bits that stand for ``content``; other keys give other digests."""
    return F.unhex(F.md5(F.concat(F.lit(f"{key}:").cast("binary"), content)))


def with_recipes(docs: DataFrame, identify: Callable[[Column, int], Column] = keyed_digest) -> DataFrame:
    """``docs`` with ``recipe``, the ordered identifiers of its chunks, in place of ``text`` (binary).

    All chunks are compared with those of the same identifier.  Should two differ, all are
    identified anew with another key, so equal recipes always mean equal texts.
    """
    for key in count():
        named = F.transform(chunks_of("text"), lambda c: F.struct(identify(c, key).alias("id"), c.alias("content")))
        known = stored(docs.withColumn("chunks", named).drop("text"))
        contents = known.select(F.explode("chunks").alias("c")).select("c.id", "c.content").distinct()
        if contents.groupBy("id").count().where("count > 1").count() == 0:
            return known.withColumn("recipe", F.col("chunks.id")).drop("chunks")


def find_copies(docs: DataFrame, *carried: Column, identify: Callable[[Column, int], Column] = keyed_digest) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``carried``.

    docs: ``doc_id`` and ``text``; other columns count only where ``carried`` uses them.  Rows with
    the same text form a group; a null text is an empty one.  Of each group one row is kept, with the
    largest doc_id, which all its rows have as ``keep_id``.  Null ids come last: a group without any
    other id keeps one row and has a null ``keep_id``.  Of rows that repeat an id and text one is kept.
    """
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text, *carried)
    recipes = with_recipes(rows, identify)
    groups = stored(recipes.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                                  F.count("*").alias("group_size")))
    names = [name for name in recipes.columns if name not in ("row", "doc_id", "recipe")]
    return join_groups(recipes, groups, "recipe", "group_size").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), *names)


def copies_table(docs: DataFrame) -> DataFrame:
    """The copies among ``docs`` with the digest of each text."""
    return find_copies(docs, F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
