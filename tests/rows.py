"""Build small tables with the project schemas from partial row dictionaries."""

from __future__ import annotations

from curata.schemas import TABLES


def table(spark, name: str, rows: list[dict]):
    schema = TABLES[name]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
