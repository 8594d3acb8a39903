"""Near-duplicate texts: an exact join on the Jaccard similarity of word n-gram sets.

Sets that can be similar enough are brought together without comparing all: sets of similar size
form a band, whose hash range is cut into more parts than two linked sets can differ in, so
that they agree on several whole parts; all but one of these may be left out, and the most common ones are.
What shares a part is compared inside size-banded tiles: hashed bitmaps bound the overlap of two sets from above by counting bits, and only what
passes is intersected exactly.  No link is missed, and two sets are compared in one tile only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.frames import connected_components, likely_among, stored

#: n-grams that one side of a tile holds at most, as far as its hashes spread evenly.
TILE_GRAMS = 400_000
#: The last bits of a part's key hold its band.
BAND_BITS = 12
#: Parts in so many sets or more count as equally common.
MANY = 1000
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2 ** 64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, from 0 to n."""
    def of(base: int) -> np.ndarray:
        factors = np.full(n + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return of(BASE), of(pow(BASE, -1, 1 << 64))


def gram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of a text's words; ASCII case is ignored.

    A text with fewer words is one gram; without words the set is empty.
    """
    raw = np.frombuffer((text or "").encode().lower() + b" ", np.uint8)
    edge = np.flatnonzero(np.diff(BLANK[raw], prepend=True))
    begins, ends = edge[::2], edge[1::2]
    if not len(begins):
        return np.zeros(0, np.uint64)
    up, down = powers(1 << max(16, len(raw).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * up[:len(raw)])])
    words = mixed((sums[ends] - sums[begins]) * down[begins])
    size = min(n, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        grams = mixed(grams + words[i:len(words) - size + 1 + i])
    return np.unique(grams)


def set_id(grams: np.ndarray) -> int | None:
    """Identifies a set; null for the empty one."""
    return int(mixed(np.add.reduce(mixed(grams + np.uint64(7)), keepdims=True)).view(np.int64)[0]) if len(grams) else None


@cache
def bands(percent: int) -> np.ndarray:
    """Smallest set size of each band; a linked set is in the same band or a neighbouring one."""
    least = [1]
    while least[-1] < 1 << 40:
        least.append(100 * least[-1] // percent + 1)
    return np.array(least)


def band_of(size: int, percent: int) -> int:
    return int(np.searchsorted(bands(percent), size, "right")) - 1


def scheme(band: int, percent: int) -> tuple[int, int, int]:
    """How sets whose smaller partner is in ``band`` are cut: parts, blank parts and common parts to leave out.

    Linked sets differ in ``apart`` grams at most, so of all parts ``agree`` are equal in both.  Each
    set may then leave out one less than that, the last ones in any order that all sets keep,
    and the two still share a part.  No parts: linked sets are equal.
    """
    most = int(bands(percent)[band + 1]) - 1
    apart = (most + 100 * most // percent) * (100 - percent) // (100 + percent)
    agree = 2 + apart // 4
    return (apart + agree, agree // 2, agree - 1 - agree // 2) if apart else (0, 0, 0)


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts; their last bits tell the band.

    Two linked sets that differ share more keys of one band than its common parts to leave out.
    """
    own, found = band_of(len(grams), percent), []
    for band in range(max(0, own - 1), own + 1):
        parts, blanks, _ = scheme(band, percent)
        if not parts:
            continue
        part = (grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        bounds = np.searchsorted(part, np.arange(parts + 1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams))])
        keys = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + mixed(np.arange(parts).astype(np.uint64) + np.uint64(band << 32)))
        blank = np.flatnonzero(np.diff(bounds) == 0)
        keys = np.delete(keys, blank[max(0, len(blank) - blanks):])
        found.append(keys >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.uint64(band))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shared_parts(parts: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by part and set, those whose part is in several sets, each once.

    ``sets`` counts the sets with that part, up to ``MANY``; ``spare`` is how many of its most common parts
    a set may leave out.
    """
    spares = np.array([scheme(band, percent)[2] for band in range(len(bands(percent)) - 1)])
    keys = ids = np.zeros(0, np.int64)
    large = None  # the last row sent, if its part may go on
    for part in chain(parts, [None]):
        if part is not None:
            keys, ids = (np.concatenate([held, part[c].to_numpy()]) for held, c in ((keys, "part"), (ids, "set_id")))
        if not len(keys):
            continue
        goes_on = large is not None and keys[0] == large[0]
        new = np.append(not goes_on or ids[0] != large[1], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
        if not new.any():
            keys = ids = keys[:0]
            continue
        keys, ids = keys[new], ids[new]
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.diff(np.append(begins, len(keys)))
        if goes_on and keys[0] == large[0]:
            counts[0] += MANY
        end = len(keys) if part is None or counts[-1] >= MANY else begins[-1]
        large = (keys[-1], ids[-1]) if end == len(keys) else None
        sets = np.minimum(np.repeat(counts, np.diff(np.append(begins, len(keys)))), MANY)[:end]
        out = np.flatnonzero(sets > 1)
        yield pa.RecordBatch.from_arrays([pa.array(keys[out]), pa.array(ids[out]), pa.array(sets[out].astype(np.int32)),
                                          pa.array(spares[keys[out] & (1 << BAND_BITS) - 1].astype(np.int32))],
                                         names=["part", "set_id", "sets", "spare"])
        keys, ids = keys[end:], ids[end:]


def links_by_part(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Each set that shares a part with others, linked (a, b) with the first of them.

    Passages that many texts quote make parts that many sets share.  Each set leaves out as many of its most
    common parts as it may, so that such passages alone seldom link texts.
    """
    def keyed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # copies add nothing
        for part in parts:
            for at in range(0, len(part), 500):
                sets = {set_id(grams): grams for grams in (gram_set(text.as_py(), n) for text in part["text"][at:at + 500]) if len(grams)}
                new = [own for own in sets if own not in sent]
                sent.update(new)
                keys = [np.zeros(0, np.uint64), *(part_keys(sets[own], percent) for own in new)]
                ids = np.repeat([0, *new], [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids, pa.int64())],
                                                 names=["part", "set_id"])

    def linked(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = first = None
        for part in parts:
            if not len(part):
                continue
            keys, ids = (part[c].to_numpy() for c in ("part", "set_id"))
            new = np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]])
            run = np.cumsum(new)
            firsts = np.concatenate([[first if first is not None else 0], ids[new]])[run]
            key, first = keys[-1], firsts[-1]
            pairs = np.unique(np.column_stack([firsts, ids])[firsts != ids], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    by_part = lambda keys: keys.repartition("part").sortWithinPartitions("part", "set_id")
    shared = stored(by_part(docs.select("text").mapInArrow(keyed, "part long, set_id long")).mapInArrow(
        lambda parts: shared_parts(parts, percent), "part long, set_id long, sets int, spare int"))
    # a set has no more parts than words
    common = Window.partitionBy("set_id", F.col("part").bitwiseAND((1 << BAND_BITS) - 1)).orderBy(F.desc("sets"), "part")
    kept = shared.withColumn("place", F.row_number().over(common)).where("place > spare").select("part", "set_id")
    return by_part(kept).mapInArrow(linked, "a long, b long").distinct()


def tile_members(members: DataFrame, percent: int) -> DataFrame:
    """Give each member (``set_id``, ``n_grams``, ``near``, ...) the tiles in which it is compared.

    A small group ``near`` is one tile.  A large one is cut by size band and hash, and each cut
    meets those of its own and the neighbouring bands.  Members of a tile are compared when their
    ``side`` differs: where two cuts meet, each is a side, else each member is one.
    """
    band = F.udf(lambda size: band_of(size, percent), "int")
    sizes = members.select("near", "n_grams").groupBy("near", "n_grams").agg(F.sum("n_grams").alias("grams"))
    cuts = (sizes.groupBy("near").agg(F.sum("grams").alias("all_grams"))
            .withColumn("cuts", F.ceil(F.col("all_grams") / TILE_GRAMS).cast("int")).drop("all_grams"))
    cut = F.pmod(F.xxhash64("set_id"), F.col("cuts")).cast("int")
    side = lambda b, c: F.struct(b.alias("band"), c.alias("cut"))
    meets = F.flatten(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda step: F.transform(
        F.sequence(F.lit(0), F.col("cuts") - 1), lambda c: side(F.col("band") + step, c))))
    own = side(F.col("band"), F.col("cut"))
    both = F.transform(meets, lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    alone = F.array(F.struct(side(F.lit(0), F.lit(0)).alias("low"), side(F.lit(0), F.lit(0)).alias("high")))
    return (members.join(cuts, "near").withColumn("band", band("n_grams")).withColumn("cut", cut)
            .withColumn("tile", F.explode(F.when(F.col("cuts") == 1, alone).otherwise(both)))
            .withColumn("side", F.when(F.col("tile.low") == F.col("tile.high"), F.col("set_id"))
                        .otherwise((own == F.col("tile.high")).cast("long")))
            .withColumn("tile", F.xxhash64("near", "tile")).drop("near", "cuts", "band", "cut"))


def linked_sets(sets: list[np.ndarray], copies: np.ndarray, sides: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, ordered by size: the place of the first one that links lead to, and its links.

    Only sets of different sides are compared; a link counts as often as the other set has copies.
    """
    sizes = np.array([len(s) for s in sets])
    bits = 1 << max(6, int(2 * sizes[-1]).bit_length())
    maps = np.zeros((len(sets), bits // 8), np.uint8)
    for row, grams in zip(maps, sets):  # a bit is set where an odd number of grams fall
        row[:] = np.packbits(np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1)
    maps, root, links = maps.view(np.uint64), np.arange(len(sets)), np.zeros(len(sets), np.int64)
    distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
    places, held = np.split(places, np.cumsum(sizes)[:-1]), np.zeros(len(distinct), bool)
    for i, own in enumerate(places):
        end = np.searchsorted(sizes, 100 * sizes[i] // percent, "right")
        near = i + 1 + np.flatnonzero(sides[i + 1:end] != sides[i])
        if not len(near):
            continue
        # sets differ in as many grams as bits at least
        total = sizes[i] + sizes[near]
        most = (total - np.bitwise_count(maps[near] ^ maps[i]).sum(1, dtype=np.int64)) // 2
        near = near[100 * most >= percent * (total - most)]
        if not len(near):
            continue
        held[own] = True
        shared = np.add.reduceat(held[np.concatenate([places[j] for j in near])], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
        held[own] = False
        linked = near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]
        links[i] += copies[linked].sum()
        links[linked] += copies[i]
        if (root[linked] != root[i]).any():
            joined = np.isin(root, np.append(root[linked], root[i]))
            root[joined] = root[joined].min()
    return root, links


def tile_links(n: int, percent: int) -> Callable:
    """Compare the texts of each tile, which come one tile after the other."""
    def compared(tile: dict[int, tuple]) -> Iterator[pd.DataFrame]:
        if len({side for _, _, side in tile.values()}) < 2:
            return
        ids = np.array(sorted(tile, key=lambda s: len(tile[s][0])), np.int64)
        sets, copies, sides = zip(*[tile[s] for s in ids])
        root, links = linked_sets(sets, np.array(copies), np.array(sides), percent)
        yield pd.DataFrame({"a": ids, "b": ids[root], "links": links})[links > 0]

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, tile = None, {}
        for part in parts:
            for key, own, copies, side, text in zip(*[part[c] for c in ("tile", "set_id", "copies", "side", "text")]):
                if key != now:
                    yield from compared(tile)
                    now, tile = key, {}
                grams = gram_set(text, n)
                if set_id(grams) == own:  # else another text under the same key
                    tile[own] = grams, copies, side
        yield from compared(tile)

    return run


def join_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``.

    docs: ``doc_id`` (long), ``text``; other columns are ignored.  Two texts are linked when their
    sets of word n-grams share at least ``percent`` per cent of their union; ``component_id`` is
    the smallest doc_id that links lead to, or the row's own; ``n_links`` counts the other rows
    linked with this one.  A null or blank text has no grams and no links; repeated rows are
    linked like any equal texts.
    """
    def measured(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sets = [gram_set(text, n) for text in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "row_key": part["row_key"],
                                "n_shingles": [len(s) for s in sets], "set_id": pd.array([set_id(s) for s in sets], "Int64")})

    # rows without doc_id go by their text
    own = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_key"), "text")
    sets = stored(own.mapInPandas(measured, "doc_id long, row_key long, n_shingles long, set_id long"))
    first = stored(sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_grams"),
        F.count("*").alias("copies")))

    near = connected_components(links_by_part(own, n, percent))
    # one text of each set stands for all
    members = near.select(F.col("node").alias("set_id"), F.col("component").alias("near")).join(first, "set_id")
    tiles = stored(tile_members(members, percent).select("row_key", "tile", "set_id", "copies", "side"))
    texts = likely_among(own, tiles, "row_key").join(tiles, "row_key").select("tile", "set_id", "copies", "side", "text")
    links = stored(texts.repartition("tile").sortWithinPartitions("tile").mapInPandas(
        tile_links(n, percent), "a long, b long, links long"))
    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))

    found = connected_components(links).select(F.col("node").alias("set_id"), "component")
    classes = stored(first.join(found, "set_id", "left").join(counts, "set_id", "left").select(
        "set_id", "first_doc", F.coalesce("component", "set_id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    least = classes.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_set = classes.join(least, "component").select("set_id", "component_id", "n_links")
    return sets.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
