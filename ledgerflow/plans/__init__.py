"""Query plans: each public function takes ``(spark, base_dir)`` and returns a
DataFrame.  ``sql/`` holds DuckDB check SQL, one file per query whose
result plain SQL can state, used by the tests as an independent check."""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str | None:
    """DuckDB SQL stating the result of query ``name``, or None when there is none."""
    f = resources.files(__name__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def check_sql_names() -> list[str]:
    d = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
