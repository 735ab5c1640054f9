"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each file is named for what it computes; tables are referred to by their raw
table names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The text of one reference query."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
