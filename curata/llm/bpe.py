"""Byte-pair encoding and decoding with a word-level vocabulary file.

Reads the JSON format of public tokenizers whose texts are normalised, split into words and
merged up to a word-end mark.  Each new word is merged with a priority queue over a linked
list of symbols; words met before come from a bounded cache.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType

#: Bytes that a worker spends on words it remembers; twice as many while it changes from one set to the next.
CACHED_BYTES = 48 << 20
#: What Python needs for a remembered word besides its letters and ids.
ENTRY_BYTES = 170
WORD_END = "</w>"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class WordBpe:
    """Encodes and decodes texts by the tokenizer file whose JSON text is given."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        vocab, merges = data["model"]["vocab"], data["model"]["merges"]
        splits = [p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.word = regex.compile(splits[0])
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + WORD_END] for s in symbols]
        # (left, right) -> (rank from 1, merged), each pair packed into one integer
        self.pairs = {vocab[a] << 32 | vocab[b]: rank << 32 | vocab[a + b] for rank, (a, b) in enumerate(merges, 1)}
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.room = CACHED_BYTES

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the merge of lowest rank first, the leftmost on ties."""
        find, n = self.pairs.get, len(word)
        ids = [self.inner[b] for b in word[:-1]] + [self.last[word[-1]]]
        due = [find(a << 32 | b, 0) for a, b in zip(ids, ids[1:])] + [0]  # merge with the next symbol
        queue = [(m >> 32) * n + i for i, m in enumerate(due) if m]
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            rank, i = divmod(heappop(queue), n)
            if due[i] >> 32 != rank:  # stale: a neighbour has changed since
                continue
            gone = after[i]
            ids[i], ids[gone], due[gone] = due[i] & 0xFFFFFFFF, -1, 0
            after[i] = right = after[gone]
            due[i] = find(ids[i] << 32 | ids[right], 0) if right < n else 0
            if right < n:
                before[right] = i
            left = before[i]
            if left >= 0:
                due[left] = find(ids[left] << 32 | ids[i], 0)
            for k in (i, left):
                if k >= 0 and due[k]:
                    heappush(queue, (due[k] >> 32) * n + k)
        return [x for x in ids if x >= 0]

    def encode_chunk(self, chunk: bytes) -> bytes:
        """Ids of a text without ASCII white space, as little-endian 32-bit integers."""
        text = chunk.decode()
        if self.special.keys().isdisjoint(parts := self.specials.split(text)):
            lower = text.lower() if text.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", text)))
            words = self.word.findall(lower)
            if words == [text]:
                return self.merged(text)
            # capitals and punctuation go, so that their words are merged once
            return b"".join([self[word.encode()] if unicodedata.is_normalized("NFC", word) and word != text
                             else self.merged(word) for word in words])
        return b"".join([pack("<I", self.special[part]) if part in self.special else self.encode_chunk(part.encode())
                         for part in parts])

    def merged(self, word: str) -> bytes:
        ids = self.merge(word.encode())
        return pack(f"<{len(ids)}I", *ids)

    def __getitem__(self, chunk: bytes) -> bytes:
        found = self.recent.get(chunk)
        if found is None:
            found = self.older.get(chunk)
            if found is None:
                found = self.encode_chunk(chunk)
            if self.room < 0:
                self.older, self.recent, self.room = self.recent, {}, CACHED_BYTES
            self.recent[chunk] = found
            self.room -= len(chunk) + len(found) + ENTRY_BYTES
        return found

    def encode(self, text: str | None) -> bytes:
        """No word spans white space, so the text is encoded piece by piece between it."""
        return b"".join(map(self.__getitem__, (text or "").encode().split()))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class BatchBpe(WordBpe):
    """The same ids; merges the distinct words of many texts side by side."""

    #: Longer words, in bytes, are merged one by one with the queue.
    LONG = 64
    NEVER = 1 << 62

    def __init__(self, definition: str):
        super().__init__(definition)
        self.word_or_break = regex.compile(self.word.pattern + "|\n")
        known = np.array(sorted(self.pairs.items()), np.int64)
        self.known_pairs, self.known_merges = known[:, 0].copy(), known[:, 1].copy()
        self.inner_ids, self.last_ids = np.array(self.inner, np.int64), np.array(self.last, np.int64)

    def due(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair of symbols, NEVER where there is none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.known_pairs, pair), len(self.known_pairs) - 1)
        return np.where(self.known_pairs[at] == pair, self.known_merges[at], self.NEVER)

    def merge_all(self, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one word after the other, and how many each word has.

        letters: the words' bytes in a row; sizes: bytes of each word.  Every pass makes one merge
        in each word that still has one: that of lowest rank, the leftmost on ties.
        """
        word, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
        long = np.flatnonzero(sizes > self.LONG)
        queued = [np.array(self.merge(letters[ends[w] - sizes[w]:ends[w]].tobytes()), np.int64) for w in long]
        done = [(np.repeat(long, [len(ids) for ids in queued]), np.concatenate([*queued, np.zeros(0, np.int64)]))]
        ids = self.inner_ids[letters]
        ids[ends - 1] = self.last_ids[letters[ends - 1]]
        due = np.append(self.due(ids[:-1], ids[1:]), self.NEVER)
        due[ends - 1] = self.NEVER
        short = np.repeat(sizes <= self.LONG, sizes)
        word, ids, due = word[short], ids[short], due[short]
        while len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(due, first), np.diff(first, append=len(ids)))
            rest = least < self.NEVER
            done.append((word[~rest], ids[~rest]))
            at = np.flatnonzero(rest & (due == least))
            at = at[np.diff(word[at], prepend=-1) != 0]
            ids[at], due[at] = due[at] & 0xFFFFFFFF, self.NEVER
            rest[at + 1] = False
            at = np.cumsum(rest)[at] - 1
            word, ids, due = word[rest], ids[rest], due[rest]
            for left in (at, at - 1):
                left = left[(left >= 0) & (left + 1 < len(ids))]
                left = left[word[left] == word[left + 1]]
                due[left] = self.due(ids[left], ids[left + 1])
        word, ids = map(np.concatenate, zip(*done))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def encode_distinct(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, one after the other, and how many each has; no chunk holds a line break."""
        coded = pa.array(self.word_or_break.findall("\n".join(chunks) + "\n")).dictionary_encode()
        words, code = coded.dictionary, coded.indices.to_numpy()
        bounds = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1].astype(np.int64)
        ids, many = self.merge_all(np.frombuffer(words.buffers()[2], np.uint8)[:bounds[-1]], np.diff(bounds))
        ends = code == words.index("\n").as_py()
        chunk = np.cumsum(ends)[~ends]
        return (gathered(ids, many, code[~ends]),
                np.bincount(chunk, many[code[~ends]], minlength=len(chunks))[:len(chunks)].astype(np.int64))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """What ``encode`` gives for each text."""
        special = {i: self.encode(text) for i, text in enumerate(texts) if text and self.specials.search(text)}
        # a final sigma is lowered like any other
        plain = ["" if i in special or not text else unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
                 for i, text in enumerate(texts)]
        chunks = pc.ascii_split_whitespace(pa.array(plain, pa.string()))
        coded = chunks.flatten().dictionary_encode()
        if not len(coded):  # no texts
            return []
        code = coded.indices.to_numpy()
        ids, many = self.encode_distinct(coded.dictionary.to_pylist())
        out = gathered(ids.astype("<u4"), many, code)
        cuts = np.append(0, np.cumsum(many[code]))[chunks.offsets.to_numpy()]
        return [special.get(i, out[cuts[i]:cuts[i + 1]].tobytes()) for i in range(len(texts))]


def gathered(values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that ``chosen`` numbers, one after the other; sizes: length of each run."""
    taken = sizes[chosen]
    upto = np.cumsum(taken)
    shift = (np.cumsum(sizes) - sizes)[chosen] - upto + taken
    return values[np.arange(taken.sum()) + np.repeat(shift, taken)]


@cache
def tokenizer(definition: str, kind: type[WordBpe] = WordBpe) -> WordBpe:
    """One tokenizer for each worker process, file and kind."""
    return kind(definition)


def load_definition(spark: SparkSession, path: str | None = None):
    """The tokenizer file, sent to each executor once.

    path: a JSON file that the Spark driver can read; by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(definition) -> Callable[[Column], Column]:
    """Column function from texts to token ids, as bytes of little-endian 32-bit integers.

    A null or empty text, or one of white space only, has no ids.  The texts are encoded
    whole, without special tokens around them.
    """
    @pandas_udf(BinaryType())
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(definition.value)
        for part in texts:
            yield part.map(bpe.encode)

    return encode.asNondeterministic()  # so that the optimiser never runs it twice


def decoder(definition) -> Callable[[Column], Column]:
    """Column function from token ids, as ``encoder`` gives them, to their vocabulary strings."""
    @pandas_udf(StringType())
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = tokenizer(definition.value)
        for part in ids:
            yield part.map(bpe.decode)

    return decode.asNondeterministic()


def recoder(definition) -> Callable[[Column], Column]:
    """Column function that encodes texts and decodes them again: a struct of ``ids`` and ``text``."""
    @pandas_udf("ids binary, text string")
    def recode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = tokenizer(definition.value)
        for part in texts:
            ids = part.map(bpe.encode)
            yield pd.DataFrame({"ids": ids, "text": ids.map(bpe.decode)})

    return recode.asNondeterministic()
