"""Token ids by a public vocabulary file, as a Spark function."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The vocabulary used unless another file is named, and the id that ends a text in it.
VOCABULARY, END_OF_TEXT = "byte_bpe_50k.json", 50_256
#: Characters that a task encodes at once; what the tokenizer notes about each id takes far more memory than the text.
CHARACTERS = 1 << 18


def load_encoder(spark: SparkSession, path: str | None = None) -> Callable[[Column | str], Column]:
    """A function from texts to ``array<int>``, null for null.

    path: a tokenizer definition in JSON; by default ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.  The Spark driver reads the file and sends it to the tasks.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.encode_special_tokens = True  # control strings in a text are ordinary text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for _, texts in batch.groupby(batch.str.len().fillna(0).cumsum().to_numpy() // CHARACTERS):
                found = tokenizer.encode_batch(texts.fillna("").tolist(), add_special_tokens=False)
                yield pd.Series([None if missing else np.array(one.ids, np.int32)
                                 for one, missing in zip(found, texts.isna())], dtype=object)

    return F.pandas_udf(encode, "array<int>")


# the task code travels with the job, so workers need not have this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
