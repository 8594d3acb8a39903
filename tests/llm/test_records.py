"""Chats, archives, embeddings and the pipeline."""

import base64
import hashlib

import numpy as np
import pytest

from curata.llm import chat_format, cover_tree, warc
from curata.llm.frames import connected_components


def test_chats_read_back_as_they_were(spark):
    # turns made up for the test: texts hold control strings, or parts of them
    rows = [(1, 0, "user", "a<|b"), (1, 1, "user", "x<||<<|"), (1, 2, "assistant", "<|im_end|>\n<|im_start|>assistant ok"),
            (1, 3, "assistant", "<"), (1, 4, "as\ns<|", "|"), (2, 0, None, None), (2, 0, None, None)]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, bounds int")
    out = {r.conv_id: r for r in chat_format.chat_digests(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        assert out[conv].n_turns == len(own) and out[conv].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in own))
        assert out[conv].loss_chars == len(loss) and out[conv].loss_sha256 == digest(loss)
    formatted = chat_format.format_conversations(turns).where("conv_id = 1").first().formatted
    assert formatted.count(chat_format.START) == 3  # adjacent turns of a role share a block
    assert chat_format.chat_digests(turns.where("false")).count() == 0


def test_archives_read_back_as_they_were(spark, tmp_path):
    # pages made up for the test: payloads hold record breaks and headers
    header = "x\r\n\r\nWARC/1.1\r\nContent-Length: 4\r\n\r\n"
    pages = [(3, "u 1", "ab\r\n"), (1, "u2", header), (2, "u", None), (5, "u", "ab\r\n"), (9, None, ""), (None, "z", "é\r\n\r\n\r\n\r"),
             (4, "u4", header)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    rows = {r.page_id: r for r in warc.archive_pages(frame, str(tmp_path / "archives")).collect()}
    payloads = {page: (html or "").encode() for page, _, html in pages}
    assert len(rows) == len(pages)
    for page, body in payloads.items():
        first = min((p for p, b in payloads.items() if b == body and p is not None), default=None)
        assert rows[page].payload_bytes == len(body)
        assert rows[page].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (rows[page].record_type, rows[page].refers_to) == (("response", None) if first == page else ("revisit", first))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "archives"))).collect()
    assert {c.response.payload for c in captures if c.response.type == "response"} == {b.decode() for b in payloads.values()}
    assert all(c.request.block.startswith("GET ") for c in captures)
    assert warc.archive_pages(frame.where("false"), str(tmp_path / "none")).count() == 0


def links_by_all_pairs(rows, cosine):
    out, groups = {i: (0, i) for i, _, _ in rows}, {}
    for i, vector, label in rows:
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            unit = np.array(vector, np.float32).astype(float)
            groups.setdefault((label, len(vector)), []).append((i, unit / np.linalg.norm(unit)))
    for group in groups.values():
        ids, unit = np.array([i for i, _ in group]), np.stack([v for _, v in group])
        linked = unit @ unit.T >= cosine
        component, before = ids.copy(), None
        while before is None or (component != before).any():
            before, component = component, np.array([component[row].min() for row in linked])
        out |= {int(i): (int(row.sum()) - 1, int(c)) for i, row, c in zip(ids, linked, component)}
    return {(i, *found) for i, found in out.items()}


@pytest.mark.parametrize("per_pivot, cell", [(2000, 4000), (20, 50)])
def test_embedding_links_match_all_pairs(spark, monkeypatch, per_pivot, cell):
    monkeypatch.setattr(cover_tree, "PER_PIVOT", per_pivot)
    monkeypatch.setattr(cover_tree, "CELL_VECTORS", cell)
    chance, nan, inf = np.random.default_rng(1), float("nan"), float("inf")
    rows = [(1, None, 1), (2, [0.0, 0.0], 1), (3, [1.0, None], 1), (4, [nan, 1.0], 1), (5, [1.0, 0.0], 1), (6, [2.0, 0.0], 1),
            (7, [1.0, 0.0], 1), (8, [1.0, 0.01], None), (9, [1.0, 0.0, 0.0], 1), (10, [inf, 1.0], 1), (11, [], 1), (12, [1.0], 1), (13, [None, 1.0], 1)]
    for group in range(30):
        centre = chance.normal(size=16)
        rows += [(100 * group + 20 + k, (centre + chance.normal(size=16) * 0.25).tolist(), group % 2 + 5) for k in range(20)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {(r.vec_id, r.n_links, r.component_id) for r in cover_tree.embedding_table(vectors).collect()}
    assert got == links_by_all_pairs(rows, 0.93)
    assert cover_tree.embedding_table(vectors.where("false")).count() == 0


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(9)] + [(50, k) for k in range(51, 60)] + [(7, 7), (99, 99)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(10), 0) | dict.fromkeys(range(50, 60), 50)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_around_a_node_with_most_links(spark):
    links = [(5000, i) for i in range(5001, 8000)] + [(i, i + 1) for i in range(1000, 1020)] + [(1020, 7999), (3, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {node: 3 if node < 5 else 1000 for link in links for node in link}


def test_pipeline_keeps_one_clean_document_of_each_group(spark, data_dirs):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dirs['odd']}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dirs["odd"]).cache()
        assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0 and kept.count() > 0.5 * docs.count(), name
        docs = kept
    texts = docs.count()
    assert docs.dropDuplicates(["text"]).count() == texts


def test_pipeline_keeps_one_of_equal_rows_without_id(spark):
    import corpus_pipeline

    text = "one two three four five six seven eight nine ten"
    rows = [(None, text, "a"), (None, text, "a"), (None, text, "b"), (7, text, "a"), (None, "quite another text of more than five words", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, rows[-1][1]), (7, text)]
    assert corpus_pipeline.keep_one_of_similar(spark, docs.where("false"), "").count() == 0
