"""Training-data preparation: prompts and fixed-length token ids.

``hashed_ids`` needs no vocabulary: it splits on white space and hashes each token to its id.
A vocabulary file (``curata.functions.tokenizer``) or, through ``encode_with``, the tokenizer of
each model can replace it.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.text import UNICODE_SPACE_CLASS
from curata.operators.medallion import train_lines
from curata.operators.models import map_by_model
from curata.operators.records import parse_lines, with_string_fields

PAD_ID = 0
VOCABULARY_SIZE = 50_000
DEFAULT_MAX_LEN = 512

_NON_SPACE_RUN = "[^" + UNICODE_SPACE_CLASS[1:-1] + "]+"


def training_prompts(qa_lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """'### Question: {question}\\n### Answer: {answer}' per JSON-object line of a train dataset."""
    parsed = parse_lines(train_lines(qa_lines, datasets).select("line_id", "dataset_id", "line")) \
        .filter(F.col("is_object"))
    fields = with_string_fields(parsed, ["question", "answer"])
    prompt = F.concat(F.lit("### Question: "), F.col("question"), F.lit("\n### Answer: "), F.col("answer"))
    return fields.select("line_id", "dataset_id", prompt.alias("prompt"))


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.regexp_extract_all(text, F.lit(_NON_SPACE_RUN), 0)


def hashed_ids(text: Column, vocabulary_size: int = VOCABULARY_SIZE) -> Column:
    """A tokenizer without a vocabulary: each token's id is its hash, from 1 to ``vocabulary_size`` - 1; 0 is padding."""
    return F.transform(whitespace_tokens(text),
                       lambda t: (F.pmod(F.xxhash64(t), F.lit(vocabulary_size - 1)) + 1).cast("int"))


def training_sets(runs: DataFrame, run_paths: DataFrame, datasets: DataFrame) -> DataFrame:
    """(run_id, model_id, dataset_id, max_length): the encoded examples that each finetune run trains on.

    run_paths: (run_id, path), the training file of each run.
    """
    by_path = datasets.groupBy(F.col("file_path").alias("path")).agg(F.min("dataset_id").alias("dataset_id"))
    length = F.coalesce(F.col("training_params.max_seq_length"), F.lit(DEFAULT_MAX_LEN)).cast("int")
    return runs.filter(F.col("task_type") == "finetune").select("run_id", "model_id", length.alias("max_length")) \
        .join(run_paths, "run_id").join(by_path, "path").select("run_id", "model_id", "dataset_id", "max_length")


def encode_examples(prompts: DataFrame, sets: DataFrame, encode: Callable[[Column], Column] = hashed_ids,
                    pad_id: int = PAD_ID) -> DataFrame:
    """The examples of each dataset and length that some run uses, encoded once whatever the number of runs.

    ``training_sets`` tells which runs use them.  encode: a function from texts to ids.
    """
    used = sets.select("dataset_id", "max_length").distinct()
    encoded = prompts.filter(F.col("prompt").isNotNull()).select("dataset_id", "line_id",
                                                                 encode(F.col("prompt")).alias("ids"))
    return pad_examples(encoded.join(used, "dataset_id"), pad_id=pad_id)


def pad_examples(examples: DataFrame, mask_padding: bool = False, pad_id: int = PAD_ID) -> DataFrame:
    """``ids`` cut to ``max_length`` and padded to it; labels copy the ids.

    mask_padding: give padding the label -100, which losses leave out.
    """
    limit = F.col("max_length").cast("int")
    real = F.slice("ids", F.lit(1), limit)
    fill = limit - F.size(real)

    def padded(values: Column, padding: int) -> Column:
        return F.concat(values, F.array_repeat(F.lit(padding), fill)).cast("array<int>")

    return examples.select(
        *[c for c in examples.columns if c != "ids"], padded(real, pad_id).alias("input_ids"),
        padded(F.array_repeat(F.lit(1), F.size(real)), 0).alias("attention_mask"),
        padded(real, -100 if mask_padding else pad_id).alias("labels"))


def encode_with(prompts: DataFrame, load_tokenizer: Callable, max_length: int = DEFAULT_MAX_LEN) -> DataFrame:
    """Encode (model_id, line_id, prompt) rows with each model's own tokenizer.

    ``load_tokenizer(model_id)`` returns a function from a list of texts to a list of id lists.
    """
    def encode(tokenize, part):
        ids = [list(i) for i in tokenize(part["prompt"].fillna("").tolist())]
        return part[["model_id", "line_id"]].assign(ids=ids)

    encoded = map_by_model(prompts.select("model_id", "line_id", "prompt"), load_tokenizer, encode,
                           "model_id string, line_id long, ids array<int>")
    return pad_examples(encoded.withColumn("max_length", F.lit(max_length)))
