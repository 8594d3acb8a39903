"""Run a supplied model, tokenizer or judge over rows, each row with the model it names."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one model.
TASKS_PER_MODEL = 64


def map_by_model(rows: DataFrame, load: Callable, apply: Callable, schema: str) -> DataFrame:
    """``apply(model, part)`` over all rows, where ``model`` is ``load(model_id)`` of the rows in ``part``.

    Rows are brought together by ``model_id``, in up to ``TASKS_PER_MODEL`` tasks a model, so a
    task loads each of its models once and holds one at a time.  ``part`` and the result are
    pandas DataFrames.
    """
    salt = F.pmod(F.xxhash64(*[c for c in rows.columns if c != "model_id"]), F.lit(TASKS_PER_MODEL))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = model = None
        for batch in batches:
            for model_id, part in batch.groupby("model_id", dropna=False):
                if model is None or held != model_id:
                    held, model = model_id, load(model_id)
                yield apply(model, part)

    return rows.repartition("model_id", salt).sortWithinPartitions("model_id").mapInPandas(run, schema)


# the task code travels with the job, so workers need not have this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
