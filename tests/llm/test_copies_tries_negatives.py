"""Exact copies, conversation tries and hard negatives against plain versions."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from curata.llm import chunk_recipes, hard_negatives, prefix_trie


def weak_digest(content, key):
    """Many chunks share an identifier until the third try."""
    full = chunk_recipes.keyed_digest(content, key)
    return F.when(F.lit(key < 2), F.substring(full, 1, 1)).otherwise(full)


def test_chunks_join_to_the_text_and_follow_the_content():
    noise = random.Random(3).randbytes(200_000)
    for text in (b"", b"a", b"x" * 100_000, noise):
        chunks = chunk_recipes.cut(text)
        assert b"".join(chunks) == text
        assert all(chunk_recipes.LEAST <= len(c) <= chunk_recipes.MOST for c in chunks[:-1])
    moved = set(chunk_recipes.cut(b"something before" + noise)) & set(chunk_recipes.cut(noise))
    assert len(moved) > 0.9 * len(chunk_recipes.cut(noise))


def test_stretches_do_not_change_the_chunks(monkeypatch):
    noise = random.Random(4).randbytes(50_000)
    whole = chunk_recipes.cut(noise)
    monkeypatch.setattr(chunk_recipes, "STRETCH", 1_000)
    assert chunk_recipes.cut(noise) == whole


@pytest.mark.parametrize("identify", [chunk_recipes.keyed_digest, weak_digest])
def test_copies_match_a_grouping_by_text(spark, identify):
    chance = random.Random(1)
    long = ["".join(chance.choices("abc é\n", k=n)) for n in (3_000, 60_000)]
    texts = [None, "", "a", "a ", "A", *long, long[1][:-1] + "!", "!" + long[1]]
    rows = [(i, chance.choice(texts)) for i in range(150)] + [(7, "a"), (7, "a"), (None, "a"), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, row int, recipe string")
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    got = chunk_recipes.find_copies(docs, F.coalesce("text", F.lit("")).alias("said"), identify=identify).collect()
    assert sorted((str(r.doc_id), r.said) for r in got) == sorted((str(i), t or "") for i, t in rows)
    kept = [r for r in got if r.kept]
    assert sorted(r.said for r in kept) == sorted(groups)
    for r in got:
        keep = max((i for i in groups[r.said] if i is not None), default=None)
        assert (r.keep_id, r.group_size) == (keep, len(groups[r.said])) and (not r.kept or r.doc_id == keep)
    assert chunk_recipes.copies_table(docs.where("false")).count() == 0


def trie_by_hand(convs):
    nodes = defaultdict(list)
    for conv, said in convs.items():
        for depth in range(len(said) + 1):
            nodes[tuple(said[:depth])].append(conv)
    out = set()
    for path, members in nodes.items():
        below = {p: m for p, m in nodes.items() if p[:len(path)] == path}
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(m) - 1) * len(p[-1][1].split()) for p, m in below.items() if p)
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(path))
        out.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_matches_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 7)
    chance = random.Random(2)
    # turns made up for the test
    turn = lambda: (chance.choice(["user", "assistant"]), chance.choice(["", "one", "two words"]))
    convs = {c * 3: [turn() for _ in range(chance.choice([0, 1, 2, 3, 4, 5, 8, 9, 13]))] for c in range(60)}
    for c in range(1, 90, 3):  # long shared beginnings, some with the same end
        convs[c] = convs[3 * (c % 5) + 60][:c % 11] + [turn() for _ in range(c % 2)]
    rows = [(c, None if i == 0 else i, role if role != "user" or i % 2 else role, text or None)
            for c, said in convs.items() for i, (role, text) in enumerate(said)]
    turns = spark.createDataFrame([(*r, "x") for r in rows + [(None, 0, "user", "lost")]],
                                  "conv_id long, turn int, role string, text string, length string")
    known = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, known).collect()]
    assert len(got) == len(set(got)) and set(got) == trie_by_hand(convs)
    assert prefix_trie.prefix_trie(turns.where("false"), known.where("false")).count() == 0
    only_root = prefix_trie.prefix_trie(turns.where("false"), known).collect()
    assert [(r.depth, r.n_convs, r.n_children, r.n_leaves) for r in only_root] == [(0, len(convs), 0, 1)]


def negatives_by_hand(rows, every):
    codes = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
             if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    out = set()
    for a, (label, own) in codes.items():
        if a % every == 0:
            score = {i: sum(x * y for x, y in zip(own, c)) for i, (_, c) in codes.items() if len(c) == len(own)}
            order = sorted((i for i in score if i != a), key=lambda i: (-score[i], i))
            for p in [i for i in order if codes[i][0] == label][:5]:
                fit = [i for i in order if codes[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
                out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:5], 1)}
    return out


@pytest.mark.parametrize("anchors, rows_at_once", [(4_000, 16_000), (7, 40)])
def test_negatives_match_all_scores(spark, monkeypatch, anchors, rows_at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "ROWS", rows_at_once)
    monkeypatch.setattr(hard_negatives, "SCORES", 100)
    chance, nan = np.random.default_rng(1), float("nan")
    rows = [(1000, None, 1), (1001, [nan, 1.0], 1), (1002, [None, 1.0], 1), (1003, [1.0, 1.0], None), (1004, [1.0, 1.0], 1),
            (1005, [], 1), (1010, [], 2), (1020, [2e9, 1.0], 3), (1021, [2.0, 1.0], 3), (1022, [1.0, 1.0], 4)]
    centres = chance.normal(size=(6, 8))
    for i in range(300):  # few distinct values, so that many scores are equal
        vector = np.round(centres[i % 6] + chance.normal(size=8) * 0.3, 1 if i % 2 else 0)
        rows.append((i, vector.tolist(), int(chance.integers(3))))
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, block int")
    got = [tuple(r) for r in hard_negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == negatives_by_hand(rows, 10)
    assert hard_negatives.mine_negatives(vectors.where("false"), F.lit(True)).count() == 0
