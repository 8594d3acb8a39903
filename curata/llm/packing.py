"""Best-fit packing of tokenised documents into training sequences of a fixed length.

The plan is made over the histogram of piece lengths, not over pieces: at most one count per
length, whatever the corpus holds.  Pieces then find their planned places by joining on
their rank among the pieces of their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.bpe import BatchBpe, load_definition, tokenizer
from curata.llm.frames import rank_within, stored

CAPACITY = 2048
#: Follows each document's tokens.
SEPARATOR = bytes(4)
#: Characters that are tokenised together, and one text more.
GROUP_CHARS = 8_000_000


def cut_into_pieces(docs: DataFrame, definition, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts and cut those longer than a sequence.

    docs: ``doc_id``, ``text``; other columns are ignored.  A null or empty text has the
    separator as its only token.  Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``
    (4 bytes a token, little endian).
    """
    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(definition.value, BatchBpe)
        for part in parts:
            for _, group in part.groupby(part["text"].str.len().fillna(0).cumsum() // GROUP_CHARS):
                rows = []
                for doc_id, encoded in zip(group["doc_id"], bpe.encode_all(group["text"].tolist())):
                    ids = encoded + SEPARATOR
                    rows += [(doc_id, start // capacity, start, len(own) // 4, own)
                             for start in range(0, len(ids) // 4, capacity)
                             for own in [ids[4 * start:4 * (start + capacity)]]]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple]:
    """Best fit, longest first, over ``counts`` (length -> number of pieces).

    Returns runs (length, first_rank, end_rank, per_sequence, first_sequence, offset): the pieces of
    that length ranked from first_rank fill sequences from first_sequence on, per_sequence in each,
    beginning at offset.  Sequences with equal room are planned together, so the work depends
    on the capacity, not on the number of pieces.
    """
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, how many)
    rooms: list[int] = []  # in order
    plan, opened = [], 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                first, many = groups[room].pop()
                if not groups[room]:
                    rooms.pop(k)
            else:
                room, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = min(room // length, left)
            full = min(many, left // each)
            plan.append((length, rank, rank + full * each, each, first, capacity - room))
            rank, left = rank + full * each, left - full * each
            leave(room - each * length, first, full)
            leave(room, first + full, many - full)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces, none longer than ``capacity``."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_slots(counts, capacity), "size long, first_rank long, end_rank long, each long, first_sequence long, begin long")
    ranked = rank_within(pieces, "length", ["doc_id", "piece"])
    fits = (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    nth = F.col("rank") - F.col("first_rank")
    # the plan's size is bounded by the capacity
    return ranked.join(F.broadcast(plan), fits).select(
        *pieces.columns, (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("begin") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document with its ``ids`` and its place in a sequence.

    Repeated rows are packed as often as they occur; no rows give no rows.
    """
    definition = load_definition(docs.sparkSession, tokenizer_path)
    return pack(stored(cut_into_pieces(docs, definition, capacity), "zstd"), capacity)


def join_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: one row per ``sequence_id`` with its ``ids``, ``length`` and ``pieces``.

    packed: what ``pack_documents`` returns.  ``ids`` has 4 bytes a token, little endian, and at
    most the capacity; ``pieces`` tells in order which part of which document stands where.
    """
    place = ["offset", "length", "doc_id", "piece", "start"]
    # once stored, the shuffle that ranked the pieces leaves the disk before the next one fills it
    parts = stored(packed, "zstd").groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct(*place, "ids"))).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda before, part: F.concat(before, part["ids"]))
    return parts.select("sequence_id", ids.alias("ids"), F.transform("parts", lambda part: F.struct(
        *[part[c].alias(c) for c in place])).alias("pieces")).select(
        "sequence_id", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids", "pieces")


def packing_table(docs: DataFrame) -> DataFrame:
    """The place of every piece, with a digest of its ids."""
    return pack_documents(docs).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
