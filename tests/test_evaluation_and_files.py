"""Answer relevancy, subword ids and model files against plain Python; texts are made up for the test."""

import hashlib
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from curata.functions.tokenizer import CHARACTERS, load_encoder
from curata.sources import artifacts
from curata.sources.layers import read_jsonl, read_lines, scan_artifacts


def split_words(text):
    return sorted(set(re.findall(r"[^\W_]+", (text or "").lower())))


def plain_relevancy(rows):
    asked = [split_words(q) for _, _, q, _ in rows]
    rarity = lambda w: math.log((len(rows) + 1) / (sum(w in a for a in asked) + 1)) + 1
    out = {}
    for (sample, generated, _, answer), question in zip(rows, asked):
        cosines = []
        for statement in re.split(r"[.!?\n]", answer or ""):
            said = split_words(statement)
            if said:
                said.remove(max(said, key=lambda w: (rarity(w), w not in question)))
                norm = math.sqrt(sum(rarity(w) ** 2 for w in said)) * math.sqrt(sum(rarity(w) ** 2 for w in question))
                cosines.append(sum(rarity(w) ** 2 for w in said if w in question) / norm if norm else 0.0)
        out[sample, generated] = sum(cosines) / len(cosines) if cosines else 0.0
    return out


def test_ids_decode_to_the_text(spark):
    from tokenizers import Tokenizer
    texts = ["### Question: why?\n### Answer: because  é", "", "<|endoftext|>", None, "x" * 3_000]
    encode = load_encoder(spark)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", encode("text").alias("ids")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert {r.text: r.ids and tokenizer.decode(r.ids, skip_special_tokens=False) for r in rows if r.text} == {t: t for t in texts if t}
    assert {r.text: r.ids for r in rows if not r.text} == {"": [], None: None}


def test_long_batches_are_encoded_in_parts(spark):
    texts = pd.Series(["what is it? " * 1_000] * 99 + [None])
    parts = list(load_encoder(spark).func(iter([texts])))
    assert sum(map(len, parts)) == 100 and max(map(len, parts)) * len(texts[0]) < 2 * CHARACTERS
    assert parts[-1].iloc[-1] is None and {ids.dtype.name for part in parts for ids in part if ids is not None} == {"int32"}


def test_model_files_are_hashed_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(artifacts, "BLOCK", 1_000)
    files = {"a.bin": b"x" * 5_500, "deep/er/_b.safetensors": b"", "deep/.c.json": b"{}", "notes.txt": b"no"}
    for name, content in files.items():
        path = tmp_path / "model" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    want = {(n, len(c), hashlib.sha256(c).hexdigest()) for n, c in files.items() if not n.endswith(".txt")}
    assert {tuple(r) for r in scan_artifacts(spark, str(tmp_path / "model")).collect()} == want
    assert scan_artifacts(spark, str(tmp_path / "missing")).collect() == []


def test_text_sources(spark, tmp_path):
    path = tmp_path / "lines.jsonl"
    path.write_text('{"a": 1, "b": "é"}\n \n{"a": 2}\n', encoding="utf-8")
    assert [r.line for r in read_lines(spark, str(path)).collect()] == ['{"a": 1, "b": "é"}', '{"a": 2}']
    schema = spark.createDataFrame([], "a long, b string").schema
    assert [tuple(r) for r in read_jsonl(spark, str(path), schema).where(F.col("a").isNotNull()).collect()] == [(1, "é"), (2, None)]
