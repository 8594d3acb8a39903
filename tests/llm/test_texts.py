"""Operators on document texts against plain Python versions and exact round trips."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from curata.llm import bpe, frames, hilbert_shards, license_scan, ngram_join, packing, quality_votes, toxicity

ODD_TEXTS = [None, "", " \n\t", "a", "a " * 5000, "x y b\n\nb\nb\r\nb", "a b c d e f g h a b c d e f g h", "É 🎉 ß"]


@pytest.fixture(scope="module")
def docs(spark, data_dirs):
    """Small odd texts beside the documents of the data folder with odd rows; extra columns have names that jobs use."""
    made = spark.createDataFrame([(-i, t, "x", None) for i, t in enumerate(ODD_TEXTS, 1)],
                                 "doc_id long, text string, source string, lang string")
    return made.unionByName(spark.read.parquet(f"{data_dirs['odd']}/documents.parquet").select(made.columns)).selectExpr(
        "*", "1 as node", "'x' as words", "2 as rank", "0 as score").cache()


def nothing(docs):
    return docs.where("false")


def test_license_phrases_match_a_word_by_word_search(docs):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def expected(text):
        words = word.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        found = [(i, label) for phrase, label in license_scan.PHRASES.items() for p in [phrase.split()]
                 for i in range(len(words) - len(p) + 1) if words[i:i + len(p)] == p]
        return (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None,
                ",".join(sorted({label for _, label in found})))

    got = license_scan.license_table(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(
        (r.doc_id, *expected(r.text)) for r in docs.collect())
    assert license_scan.license_table(nothing(docs)).count() == 0


def test_repeated_rows_are_each_scanned(spark):
    rows = [(None, "mit license"), (None, "mit license"), (None, None), (None, None), (1, "cc by"), (1, "cc by"), (1, "x")]
    got = license_scan.license_table(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter((r.doc_id, r.labels) for r in got) == {(None, "mit"): 2, (None, ""): 2, (1, "cc-by"): 2, (1, ""): 1}


def test_notice_with_an_inserted_word_is_found(spark):
    text = "x " + license_scan.NOTICES["mit-notice"].replace("charge", "any charge at all")
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text), (2, "free software")], "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in row.collect()}
    assert [s.label for s in spans[1]] == ["mit-notice"] and spans[1][0].start == 1 and spans[2] == []


def similar_by_all_pairs(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    component, links = {i: i for i in sets}, collections.Counter()
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            linked = i != j and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both)
            links[i] += bool(linked)
            if linked and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {(i, len(sets[i]), component[i], links[i]) for i in sets}


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_similar_texts_match_all_pairs(spark, monkeypatch, n, percent):
    # words made up for the test: groups of copies in which some words differ
    chance = random.Random(5)
    rows = [(1, None), (2, " "), (3, "a b"), (4, "A b"), (5, "a b c"), (6, "a b")]
    for _ in range(25):
        size = chance.choice([6, 8, 12, 30, 80, 300])
        base = [chance.choice("abcdefghijklmnop") * chance.randint(1, 3) for _ in range(size)]
        for _ in range(chance.choice([1, 2, 5, 20])):
            words = base[:]
            for _ in range(chance.randint(0, max(1, size // 30))):
                words[chance.randrange(size)] = f"z{chance.randrange(99)}"
            rows.append((len(rows) + 1, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert set(map(tuple, ngram_join.join_similar(docs, n, percent).collect())) == similar_by_all_pairs(rows, n, percent)


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_GRAMS", 300)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:30] + [f"v{i}"] + base[30:60 - i % 7])) for i in range(40)]
    rows += [(i + 40, text) for i, text in rows[:9]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert set(map(tuple, ngram_join.join_similar(docs, 2, 80).collect())) == similar_by_all_pairs(rows, 2, 80)


def test_rows_are_dropped_before_a_join_that_needs_few(spark):
    rows = spark.range(-5_000, 5_000).selectExpr("id as key", "repeat('x', 9) as text")
    kept = {r.key for r in frames.likely_among(rows, spark.range(0, 5_000, 50).selectExpr("id as key"), "key").collect()}
    assert kept >= set(range(0, 5_000, 50))
    assert len(kept) < 110


def test_linked_sets_share_more_parts_than_they_leave_out():
    chance = np.random.default_rng(3)
    linked = 0
    for _ in range(3000):
        size = int(chance.integers(1, 400))
        a = np.unique(chance.integers(0, 2**64, size, np.uint64))
        b = np.unique(np.concatenate([a[chance.integers(0, len(a) // 8 + 1):], chance.integers(0, 2**64, size // 20 + 1, np.uint64)]))
        shared = len(np.intersect1d(a, b))
        for percent in (80, 85):
            if len(a) != shared and 100 * shared >= percent * (len(a) + len(b) - shared):
                linked += 1
                band = ngram_join.band_of(min(len(a), len(b)), percent)
                both = np.intersect1d(ngram_join.part_keys(a, percent), ngram_join.part_keys(b, percent))
                own = both & np.uint64((1 << ngram_join.BAND_BITS) - 1) == band
                assert own.sum() > ngram_join.scheme(band, percent)[2]
    assert linked > 500


@pytest.mark.parametrize("many", [3, 1000])
def test_shared_parts_are_counted_across_batches(monkeypatch, many):
    monkeypatch.setattr(ngram_join, "MANY", many)
    chance = random.Random(2)
    for _ in range(300):
        rows = sorted((chance.randint(0, 4) << ngram_join.BAND_BITS, chance.randint(0, 6)) for _ in range(chance.randint(0, 30)))
        batches, at = [], 0
        while at < len(rows):
            size = chance.randint(0, 5)
            batches.append(pa.RecordBatch.from_pydict({"part": pa.array([k for k, _ in rows[at:at + size]], pa.int64()),
                                                       "set_id": pa.array([i for _, i in rows[at:at + size]], pa.int64())}))
            at += size
        got = [(r["part"], r["set_id"], r["sets"]) for out in ngram_join.shared_parts(iter(batches), 80) for r in out.to_pylist()]
        sets = collections.Counter(k for k, _ in set(rows))
        assert got == [(k, i, min(sets[k], many)) for k, i in sorted(set(rows)) if sets[k] > 1]


def test_bpe_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = open(path, encoding="utf-8").read()
    library, own, batch = Tokenizer.from_file(path), bpe.WordBpe(definition), bpe.BatchBpe(definition)
    texts = [r.text for r in docs.select("text").collect()] + [
        "It's ΑΣ İstanbul <|endoftext|>a<|startoftext|>  ##Foo_bar don't'LL ＡＢ q \x1c\x85 z", "日本語 テスト🎉🎉", "ﬁ ½ ² Ⅷ ٣"]
    for text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)
    long = ["a" * 3000 + " " + "xyz" * 40 + " b", None, "", " \n"]
    assert batch.encode_all(texts + long) == [own.encode(text) for text in texts + long]
    assert batch.encode_all([]) == [] and batch.encode_all([None]) == [b""]


def test_packing_fills_sequences_without_gaps(docs):
    rows = packing.packing_table(docs).toPandas()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = bpe.WordBpe(open(path, encoding="utf-8").read())
    ids = {r.doc_id: own.encode(r.text) + bytes(4) for r in docs.collect()}
    for r in rows.itertuples():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)])
    assert rows.length.sum() == sum(len(x) // 4 for x in ids.values())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    assert rows.sequence_id.nunique() <= 1.01 * rows.length.sum() / 2048 + 1
    assert packing.pack_documents(nothing(docs)).count() == 0


def test_packed_sequences_hold_every_token(spark):
    docs = spark.createDataFrame([(1, "a b " * 3000), (2, None), (3, "x y z"), (3, "x y z"), (None, "b")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = bpe.WordBpe(open(path, encoding="utf-8").read())
    found = collections.defaultdict(list)
    for row in packing.join_sequences(packing.pack_documents(docs)).collect():
        assert len(row.ids) == 4 * row.length == 4 * sum(p.length for p in row.pieces) <= 4 * 2048
        for p in row.pieces:
            found[p.doc_id, p.start].append(bytes(row.ids[4 * p.offset:4 * (p.offset + p.length)]))
    texts = collections.defaultdict(list)
    for (doc_id, _), pieces in sorted(found.items(), key=lambda item: item[0][1]):
        texts[doc_id].append(pieces)
    whole = {doc_id: [b"".join(x) for x in zip(*pieces)] for doc_id, pieces in texts.items()}
    ids = {t: own.encode(t) + bytes(4) for t in ("a b " * 3000, None, "x y z", "b")}
    assert whole == {1: [ids["a b " * 3000]], 2: [ids[None]], 3: [ids["x y z"]] * 2, None: [ids["b"]]}


def test_sequences_are_joined_from_stored_pieces(spark):
    """The shuffle that ranks the pieces must not be on disk together with the one that joins them."""
    docs = spark.createDataFrame([(n, f"text {n}") for n in range(5)], "doc_id long, text string")
    sequences = packing.join_sequences(packing.pack_documents(docs))
    assert "Window" not in sequences._jdf.queryExecution().optimizedPlan().toString()
    assert sequences.selectExpr("sum(size(pieces))").first()[0] == 5


def test_packing_plan_covers_every_piece_once():
    counts = {7: 1000, 5: 333, 3: 10, 10: 4, 1: 2}
    places = collections.Counter()
    for length, first, end, each, sequence, begin in packing.plan_slots(counts, 10):
        for rank in range(first, end):
            at = begin + (rank - first) % each * length
            places.update((sequence + (rank - first) // each, token) for token in range(at, at + length))
    assert max(places.values()) == 1 and len(places) == sum(k * n for k, n in counts.items())
    assert max(token for _, token in places) < 10


def test_shards_are_even_and_gapless(docs):
    rows = hilbert_shards.shard_documents(docs, 7).toPandas()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all(r.size == len(texts[r.doc_id]) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in rows.itertuples(index=False))
    sizes = rows.groupby("shard").slot.agg(["size", "min", "max", "nunique"])
    assert sizes["size"].max() - sizes["size"].min() <= 1 and set(sizes["min"]) == {0}
    assert (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    assert rows.sort_values(["shard", "slot"]).cell.is_monotonic_increasing
    assert hilbert_shards.shard_documents(nothing(docs)).count() == 0


def test_every_row_is_written_to_one_shard(spark, tmp_path):
    rows = [(None, "a", "s", "en"), (None, "a", "s", "en"), (None, "b", None, None), (1, "c", "s", "en"), (1, "c", "s", "en"), (1, None, "t", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    written = hilbert_shards.write_shards(docs, str(tmp_path / "shards"), 3).collect()
    assert collections.Counter(tuple(r.document) for r in written) == collections.Counter(rows)
    assert sorted((r.shard, r.slot) for r in written) == [(shard, slot) for shard in range(3) for slot in range(2)]
    table = hilbert_shards.shard_table(docs, str(tmp_path / "table")).collect()
    assert collections.Counter((r.doc_id, r.size) for r in table) == collections.Counter((i, len(t or "") + 8) for i, t, _, _ in rows)
    assert hilbert_shards.shard_table(nothing(docs), str(tmp_path / "none")).count() == 0


def test_hilbert_curve_moves_one_step_at_a_time():
    points = np.array([[a, b, c] for a in range(16) for b in range(16) for c in range(16)])
    index = hilbert_shards.hilbert_index(points, 4)
    assert sorted(index) == list(range(4096))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_quality_counts_match_a_plain_count(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")

    def expected(text):
        text = text or ""
        words, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))

    rows = quality_votes.quality_table(docs).collect()
    assert collections.Counter(tuple(r)[:6] for r in rows) == collections.Counter((r.doc_id, *expected(r.text)) for r in docs.collect())
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in rows)
    assert not any(r.kept and r.base_failed for r in rows)
    assert quality_votes.quality_table(nothing(docs)).count() == 0


def test_quality_agrees_with_labels(spark, data_dirs):
    folder = data_dirs["sf0.01"]
    rows = quality_votes.quality_table(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "kept", "base_failed").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    judged = rows[~rows.base_failed]
    assert judged[judged.quality == 1].kept.mean() > 0.97
    assert rows[rows.quality == 0].kept.mean() < 0.5


def test_toxicity_on_documents_it_has_not_seen(spark, data_dirs):
    folder = data_dirs["sf0.01"].replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.toxicity_table(spark.read.parquet(f"{folder}/documents.parquet"), labels).join(
        labels.select("doc_id", "toxic"), "doc_id").where("held_out").toPandas()
    assert (rows.predicted == rows.toxic).mean() > 0.97
    assert rows[rows.toxic == 1].predicted.mean() > 0.85


def test_toxicity_without_labels_or_documents(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.toxicity_table(docs, labels).collect()} == {0.0}
    assert toxicity.toxicity_table(nothing(docs), labels).count() == 0
