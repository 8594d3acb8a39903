"""DuckDB SQL stating the result of jobs that plain SQL can express; used to check them."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
