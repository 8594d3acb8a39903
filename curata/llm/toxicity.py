"""Toxicity scores: boosted trees over dense features of a text, calibrated on rows of their own.

The features are rates: words of a lexicon, how near they stand to a second person, capitals,
punctuation and obfuscated spelling.  The lexicon is learned from labelled documents, as whole
words and as word beginnings.  Half of the labelled rows give the lexicon and a quarter each the
trees and the calibration, so that none is fitted to what another has learned by heart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.boosting import BoostedTrees, isotonic_knots
from curata.llm.frames import stored

#: Labelled documents that a model is fitted on at most; a hash of doc_id chooses them.
TRAINING_ROWS = 20_000
#: A term enters the lexicon when it is in so many toxic documents, and in such a share of them,
#: and when such a share of the documents that hold it is toxic.
LEAST_TOXIC, LEAST_SHARE, LEAST_PURITY, LEXICON_TERMS = 3, 0.005, 0.8, 4_000
BEGINNING = 4
SECOND_PERSON = "you your yours du dich dir dein deine tu toi te vous votre vos usted ustedes ti vosotros tus".split()
#: Every ASCII character but letters and digits parts words; other characters belong to them.
SPACED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
CAPITALS = bytes(range(65, 91))
OBFUSCATED = re.compile(rb"[a-z][0-9@$*#!]+[a-z]", re.I)
#: Classes of words, one byte each: in the lexicon, beginning like it, second person.
WORD, LIKE, PERSON = b"w", b"l", b"p"
NEAR = re.compile(rb"(?=p.{0,4}[wl]|[wl].{0,4}p)", re.S)
CACHED_WORDS = 300_000


class WordClasses(dict):
    """The class of each word, remembered for a bounded number of words."""

    def __init__(self, words: frozenset[bytes], beginnings: frozenset[bytes]):
        self.words, self.beginnings = words, beginnings
        self.persons = frozenset(w.encode() for w in SECOND_PERSON)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        start = word.decode(errors="ignore")[:BEGINNING].encode()
        found = (PERSON if word in self.persons else WORD if word in self.words
                 else LIKE if start in self.beginnings else b".")
        self[word] = found
        return found


def text_features(text: str | None, classes: WordClasses) -> list[float]:
    text = text or ""
    raw = text.encode()
    words = text.lower().encode().translate(SPACED).split()
    kinds = b"".join(map(classes.__getitem__, words))
    per_word, per_byte = 1 / max(1, len(words)), 1 / max(1, len(raw))
    known, alike = kinds.count(WORD), kinds.count(LIKE)
    return [known * per_word, alike * per_word, known, known + alike, len(NEAR.findall(kinds)) * per_word,
            (len(raw) - len(raw.translate(None, CAPITALS))) * per_byte, raw.count(b"!") * per_word,
            raw.count(b"?") * per_word, len(OBFUSCATED.findall(raw)) * per_word, float(np.log1p(len(words)))]


@dataclass
class ToxicityModel:
    """What scoring needs; ``trees`` is None where the labels do not tell two classes apart."""

    words: frozenset[bytes] = frozenset()
    beginnings: frozenset[bytes] = frozenset()
    trees: BoostedTrees | None = None
    knots: tuple = field(default=((0.0,), (0.0,)))

    def scores(self, texts: pd.Series, classes: WordClasses) -> np.ndarray:
        if self.trees is None or not len(texts):
            return np.zeros(len(texts))
        features = np.array([text_features(t, classes) for t in texts])
        return np.interp(self.trees.raw(features), *self.knots)


def fit_toxicity(docs: DataFrame, labels: DataFrame, chosen: str = "true", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic``) marks and SQL ``chosen`` admits.

    docs: ``doc_id``, ``text``.  Labels without doc_id or mark are left out; of repeated ones the
    highest counts.  At most ``rows`` labelled documents are used.
    """
    marked = (labels.where("doc_id is not null and toxic is not null").where(chosen)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # the labels taken are bounded by ``rows``
    sample = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(marked), "doc_id")
                    .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4))))
    own = sample.where("part < 2")
    terms = F.array_distinct(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    starts = F.array_distinct(F.transform(F.filter(terms, lambda w: F.length(w) >= BEGINNING),
                                          lambda w: F.substring(w, 1, BEGINNING)))

    least = max(LEAST_TOXIC, LEAST_SHARE * (own.agg(F.sum("toxic")).first()[0] or 0))

    def lexicon(found) -> frozenset[bytes]:
        counts = own.select("toxic", F.explode(found).alias("term")).where("term <> ''").groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
        pure = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= LEAST_PURITY * F.col("all")))
        return frozenset(r.term.encode() for r in pure.orderBy(F.desc("toxic"), "term").limit(LEXICON_TERMS).collect())

    model = ToxicityModel(lexicon(terms), lexicon(starts))

    def features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = WordClasses(model.words, model.beginnings)
        for part in parts:
            yield pd.DataFrame({"features": [text_features(t, classes) for t in part["text"]],
                                "toxic": part["toxic"], "part": part["part"]})

    table = sample.where("part >= 2").select("text", "toxic", "part").mapInPandas(
        features, "features array<double>, toxic double, part int").toPandas()
    fitted, held = (table[table["part"] == k] for k in (2, 3))
    if fitted["toxic"].nunique() == 2 and held["toxic"].nunique() == 2:
        model.trees = BoostedTrees(np.array(fitted["features"].tolist()), fitted["toxic"].to_numpy())
        model.knots = isotonic_knots(model.trees.raw(np.array(held["features"].tolist())), held["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: list[str]) -> DataFrame:
    """One row per row of ``docs``: the ``carry`` columns in the struct ``document``, and ``score``.

    Reads whole texts.  A null or empty text is scored like any other, by its lack of words;
    without two classes of labels every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        classes = WordClasses(fitted.words, fitted.beginnings)
        for texts in parts:
            yield pd.Series(fitted.scores(texts, classes))

    # not run again for each use of the score
    return docs.select(F.struct(*carry).alias("document"), score.asNondeterministic()("text").alias("score"))


def toxicity_table(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The score of every document; a fifth of the documents, by doc_id, is never learned from."""
    fold = "crc32(cast(cast(doc_id as string) as binary)) % 5"
    model = fit_toxicity(docs, labels, f"{fold} <> 0")
    return score_toxicity(docs, model, ["doc_id"]).select("document.doc_id", "score").select(
        "doc_id", F.coalesce(F.expr(f"{fold} = 0"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
