"""Column-name rules of the feature store."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

# Characters that, in runs, become one underscore in a store name.
_SEPARATORS = re.compile(r"[ \t\n,;:{}()/=\-+]+")


def normalize_name(name: str) -> str:
    """The store's name for a column.

    Lower-case; each run of space, tab, newline or any of ``, ; : { } ( ) / = - +``
    becomes one ``_``; then compatibility-decompose (NFKD) and drop every
    non-ASCII character.  Existing underscores are kept, never merged.
    """
    replaced = _SEPARATORS.sub("_", name.lower())
    return unicodedata.normalize("NFKD", replaced).encode("ascii", "ignore").decode("ascii")


def normalize_names(names: Iterable[str]) -> dict[str, str]:
    """Map raw names to store names, refusing two raw names with one store name."""
    mapping: dict[str, str] = {}
    seen: dict[str, str] = {}
    for raw in names:
        new = normalize_name(raw)
        if new in seen and seen[new] != raw:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
        mapping[raw] = new
    return mapping


def stored_names(names: Iterable[str]) -> list[str]:
    """Column names that stay apart in storage that ignores case: a repeated one gets a number, as in ``name~2``."""
    seen: dict[str, int] = {}
    found = []
    for name in names:
        times = seen[name.lower()] = seen.get(name.lower(), 0) + 1
        found.append(name if times == 1 else f"{name}~{times}")
    return found


def columns_by_parts(names: Iterable[str], included: Iterable[str], excluded: Iterable[str] = ()) -> list[str]:
    """The names that contain every included part and no excluded one, as plain text, in their order."""
    included, excluded = list(included), list(excluded)
    return [n for n in names if all(p in n for p in included) and not any(p in n for p in excluded)]


def quote(name: str) -> str:
    """Back-quote a column name for use in SQL or ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A Spark SQL string literal for any text (quotes and backslashes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
