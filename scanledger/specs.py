"""SQL specifications that define each query's expected result in DuckDB SQL over the raw tables.

A specification is a ``.sql`` file named after the query and stored next to its module. It favours readability
over scalability, so it serves as both documentation and an independent check of the Spark code. Shared
relations are defined in ``plans/shared``, one per file.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "shared"


def load_spec(query: Callable[..., object]) -> str | None:
    """Load a query's specification as a self-contained statement, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return prepend_shared_relations(path.read_text()) if path.exists() else None


def prepend_shared_relations(sql: str) -> str:
    """Prepend a CTE for each shared relation that ``sql`` references."""
    ctes = [
        f"{name} AS (\n{body})"
        for name, body in _find_referenced_relations(sql).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _find_referenced_relations(sql: str) -> dict[str, str]:
    relations: dict[str, str] = {}
    for path in sorted(_SHARED_SQL_DIR.glob("*.sql")):
        if re.search(rf"\b(FROM|JOIN) {path.stem}\b", sql):
            relations |= {
                **_find_referenced_relations(path.read_text()),
                path.stem: path.read_text(),
            }
    return relations
