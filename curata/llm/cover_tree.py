"""Near-duplicate embeddings: all pairs above a cosine, found by cover trees traversed in pairs.

On the unit sphere a least cosine is a greatest distance.  Vectors are dealt to the nearest of
some pivots, whose cells form the top of the tree; only cells that can hold close vectors meet.
Inside a cell, nested levels with halving radii cover the vectors, and two trees are walked
together: a pair of nodes is dropped when their centres are further apart than both radii
and the greatest distance.  What remains is compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.frames import connected_components, stored

#: One vector in so many becomes a pivot, up to a number that one table on the driver can hold.
PER_PIVOT, MOST_PIVOTS = 2_000, 1_000
#: A cell with more vectors is cut by hash; the cuts meet one another.
CELL_VECTORS = 4_000
LEAF = 48
SLACK = 1e-7


@dataclass
class Node:
    """Vectors around a centre, none further from it than ``radius``."""

    centre: int
    radius: float
    members: np.ndarray
    children: list[Node]


def build_tree(unit: np.ndarray, members: np.ndarray, centre: int, reach: float = 2.0) -> Node:
    """Cover ``members`` by children whose vectors lie within half of ``reach`` of a child's centre."""
    away = distances(unit[members], unit[[centre]])[:, 0]
    node = Node(centre, float(away.max()), members, [])
    half = min(reach, node.radius) / 2
    if len(members) <= LEAF or half < 1e-6:
        return node
    left = members
    while len(left):
        near = distances(unit[left], unit[left[:1]])[:, 0] <= half
        near[0] = True
        node.children.append(build_tree(unit, left[near], left[0], half))
        left = left[~near]
    return node


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * (a @ b.T)))


class TileLinks:
    """Counts and joins the links among the vectors of one tile."""

    def __init__(self, unit: np.ndarray, copies: np.ndarray, cosine: float):
        self.unit, self.copies, self.cosine = unit, copies, cosine
        self.most = np.sqrt(2 - 2 * cosine) + SLACK
        self.links, self.root = np.zeros(len(unit), np.int64), np.arange(len(unit))

    def traverse(self, a: Node, b: Node) -> None:
        """Find the links between two nodes; for a node with itself, each pair once."""
        if not a.children and not b.children:
            return self.compare(a.members, b.members, a is b)
        firsts, seconds = a.children or [a], b.children or [b]
        centres = lambda nodes: self.unit[[n.centre for n in nodes]]
        radii = lambda nodes: np.array([n.radius for n in nodes])
        close = distances(centres(firsts), centres(seconds)) <= radii(firsts)[:, None] + radii(seconds) + self.most
        if a is b:
            close = np.triu(close)
        for i, j in np.argwhere(close):
            self.traverse(firsts[i], seconds[j])

    def compare(self, a: np.ndarray, b: np.ndarray, same: bool) -> None:
        linked = self.unit[a] @ self.unit[b].T >= self.cosine
        if same:
            np.fill_diagonal(linked, False)
        self.links[a] += linked @ self.copies[b]
        if not same:
            self.links[b] += self.copies[a] @ linked
        for i in np.flatnonzero(linked.any(1)):
            roots = self.root[np.append(b[linked[i]], a[i])]
            if (roots != roots[0]).any():
                self.root[np.isin(self.root, roots)] = roots.min()


def node_of_usable() -> Column:
    """Identifies a vector and its label; null for vectors that cannot link, as a hash would skip their nulls."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    return F.when(usable, F.xxhash64("label", "embedding"))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct vectors that can link, with ``space`` (label and dimension), ``node`` and ``copies``."""
    return vectors.where("node is not null").groupBy(F.xxhash64("label", F.size("embedding")).alias("space"), "node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))


def unit_rows(embeddings: pd.Series) -> np.ndarray:
    rows = np.stack(embeddings.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def meeting_cells(distinct: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """Deal vectors to cells; returns them and the pairs of cells that may hold links.

    The pivots are a sample by hash, of bounded size.  A space without a pivot is one cell.
    """
    spark = distinct.sparkSession
    share = min(1 / PER_PIVOT, MOST_PIVOTS / max(1, distinct.count()))
    chosen = distinct.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(share * (1 << 30)))
    pivots = chosen.select("space", "node", "embedding").limit(2 * MOST_PIVOTS).toPandas()
    by_space = {space: (own["node"].to_numpy(), unit_rows(own["embedding"])) for space, own in pivots.groupby("space")}
    shared = spark.sparkContext.broadcast(by_space)

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["cell"], part["away"] = part["space"], 2.0
            for space, own in part.groupby("space"):
                if space in shared.value:
                    nodes, centres = shared.value[space]
                    away = distances(unit_rows(own["embedding"]), centres)
                    part.loc[own.index, "cell"], part.loc[own.index, "away"] = nodes[away.argmin(1)], away.min(1)
            yield part

    dealt = stored(distinct.mapInPandas(deal, "space long, node long, embedding array<float>, copies long, first_id long, "
                                              "cell long, away double"))
    cells = dealt.groupBy("space", "cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / CELL_VECTORS).alias("cuts"))
    # at most as many cells as pivots
    around = cells.where(F.col("space") != F.col("cell")).toPandas()
    pairs = []
    for space, own in around.groupby("space"):
        nodes, centres = by_space[space]
        at = {n: i for i, n in enumerate(nodes)}
        own_centres = centres[[at[c] for c in own["cell"]]]
        radius = own["radius"].to_numpy()
        close = distances(own_centres, own_centres) <= radius[:, None] + radius + np.sqrt(2 - 2 * cosine) + SLACK
        np.fill_diagonal(close, True)
        cell, cuts = own["cell"].to_numpy(), own["cuts"].to_numpy()
        pairs += [(int(space), int(cell[i]), int(cell[j]), int(cuts[i]), int(cuts[j])) for i, j in np.argwhere(close)]
    columns = "space long, cell long, other long, cuts long, other_cuts long"
    alone = cells.where(F.col("space") == F.col("cell")).select("space", "cell", F.col("cell").alias("other"), "cuts",
                                                                F.col("cuts").alias("other_cuts"))
    return dealt, spark.createDataFrame(pairs, columns).union(alone)


def compare_tiles(cosine: float):
    """Traverse each tile, whose rows come together: links per vector, and one way to its component."""
    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        found = TileLinks(unit_rows(rows["embedding"]), rows["copies"].to_numpy(), cosine)
        sides = [np.flatnonzero(rows["side"] == s) for s in (0, 1)]
        trees = [build_tree(found.unit, side, side[0]) for side in sides if len(side)]
        if rows["alone"].iloc[0]:
            found.traverse(trees[0], trees[0])
        elif len(trees) == 2:
            found.traverse(*trees)
        linked = found.links > 0
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "links": found.links, "near": nodes[found.root]})[linked]

    return compared


def link_embeddings(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links`` and ``component_id``.

    vectors: ``vec_id``, ``embedding`` (array of float), ``label``; other columns are ignored.
    Vectors are compared when their labels are equal and not null, and their dimensions are
    equal.  ``n_links`` counts the other vectors with at least this cosine, equal ones included;
    ``component_id`` is the smallest vec_id that links lead to.  A vector that is null, empty,
    zero, or holds nulls or values that are not finite has no links.
    """
    own = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding")).withColumn(
        "node", node_of_usable())
    dealt, meets = meeting_cells(stored(usable_vectors(own)), cosine)
    cut = F.pmod(F.xxhash64("node"), F.col("cuts"))
    side = lambda cell, number: F.struct(cell.alias("cell"), number.cast("long").alias("cut"))
    placed = (dealt.join(meets, ["space", "cell"]).withColumn("own", side(F.col("cell"), cut))
              .withColumn("partner", F.explode(F.transform(F.sequence(F.lit(0), F.col("other_cuts") - 1),
                                                           lambda c: side(F.col("other"), c)))))
    tiles = placed.select(F.xxhash64("space", F.least("own", "partner"), F.greatest("own", "partner")).alias("tile"),
                          (F.col("own") > F.col("partner")).cast("int").alias("side"), (F.col("own") == F.col("partner")).alias("alone"),
                          "node", "embedding", "copies")
    compare = compare_tiles(cosine)
    found = stored(tiles.groupBy("tile").applyInPandas(compare, "node long, links long, near long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    near = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    classes = stored(dealt.select("node", "copies", "first_id").join(links, "node", "left").join(near, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")))
    least = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = classes.join(least, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return own.select("vec_id", "node").join(by_node, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_table(vectors: DataFrame) -> DataFrame:
    """Links and component of every vector; one vector of each component is kept."""
    return link_embeddings(vectors).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
