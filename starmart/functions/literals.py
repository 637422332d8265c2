"""Helpers for formatting Python values as SQL literals."""

from collections.abc import Iterable


def sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_string_literals(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for use in ``IN`` or ``array``."""
    return ", ".join(map(sql_text, values))
