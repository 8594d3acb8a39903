"""Supplied models, tokenizers and judges run through Arrow batches, each row with its own model."""

import pandas as pd
from curata.operators import training as TR


def fake_model(model_id):
    # made-up model for the test: its name and the last word; fails on prompts containing "boom"
    def model(prompts):
        if any("boom" in p for p in prompts):
            raise RuntimeError("model failure")
        return [f" {model_id}:{p.split()[-1]} " for p in prompts]
    return model


def fake_tokenizer(model_id):
    # made-up tokenizer for the test: one id per character code, modulo the number in the model's name
    return lambda texts: [[ord(c) % int(model_id) for c in t] for t in texts]


def fake_judge(model_id):
    # made-up judge for the test: the lengths of the texts, no score for recall
    return lambda rows: pd.DataFrame({
        "faithfulness": rows["answer"].str.len().tolist(), "answer_relevancy": rows["question"].str.len().tolist(),
        "context_precision": rows["contexts"].map(len).tolist(), "context_recall": [None] * len(rows)})


def test_each_model_encodes_with_its_own_tokenizer(spark):
    prompts = spark.createDataFrame([("100", 1, "abc"), ("100", 2, "abcdefgh"), ("10", 1, "abc"), ("10", 3, None)],
                                    "model_id string, line_id long, prompt string")
    got = {(r.model_id, r.line_id): r.input_ids for r in TR.encode_with(prompts, fake_tokenizer, 5).collect()}
    assert got == {("100", 1): [97, 98, 99, 0, 0], ("100", 2): [97, 98, 99, 0, 1], ("10", 1): [7, 8, 9, 0, 0],
                   ("10", 3): [0] * 5}


def test_default_tokenizer_gives_equal_words_equal_ids(spark):
    prompts = spark.createDataFrame([(1, 1, "b a  a"), (1, 2, "a c"), (2, 3, "a"), (1, 4, None)],
                                    "dataset_id long, line_id long, prompt string")
    sets = spark.createDataFrame([(7, 1, 2), (8, 1, 2), (9, 1, 4)], "run_id long, dataset_id long, max_length int")
    got = {(r.line_id, r.max_length): r for r in TR.encode_examples(prompts, sets).collect()}
    assert set(got) == {(1, 2), (1, 4), (2, 2), (2, 4)}   # once per length, whatever the number of runs
    b, a, again, padding = got[1, 4].input_ids
    assert a == again != b and padding == 0 and 0 < min(a, b) and max(a, b) < TR.VOCABULARY_SIZE
    assert got[1, 2].input_ids == [b, a] and got[2, 4].input_ids[0] == a
    assert got[1, 4].attention_mask == [1, 1, 1, 0]
