"""Reference SQL (DuckDB dialect) that states what the models return, used to test them.

Each ``<name>.sql`` file beside the plan modules computes the query of the same
name over the landed tables registered as views under their own names. A file may
include a shared common table expression with ``@{cte_<name>}`` and takes
parameters such as ``@{as_of}`` as SQL literals (``@`` marks them, since ``$``
is a regular-expression anchor in SQL text).
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"@\{(cte_[a-z0-9_]+)\}")


class _SqlTemplate(Template):
    delimiter = "@"


def sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("cte_"))


def _literal(value: object) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return "(" + ", ".join(_literal(v) for v in value) + ")"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def _expand(text: str, seen: tuple[str, ...] = ()) -> str:
    def include(m: re.Match) -> str:
        name = m.group(1)
        if name in seen:
            raise ValueError(f"circular include of {name}")
        return _expand((SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";"), seen + (name,))

    return _INCLUDE.sub(include, text)


def load(name: str, **params: object) -> str:
    """The reference SQL of ``name`` with includes expanded and parameters bound."""
    text = _expand((SQL_DIR / f"{name}.sql").read_text())
    return _SqlTemplate(text).substitute({k: _literal(v) for k, v in params.items()})
