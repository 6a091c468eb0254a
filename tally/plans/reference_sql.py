"""Reference SQL for the analyses, one ``sql/<analysis>.sql`` file each.

The files state in plain SQL (DuckDB dialect, over views named after the input tables) what each
analysis returns; the tests run them next to the Spark jobs and compare results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("tally.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("tally.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
