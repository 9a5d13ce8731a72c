"""Validation and quoting for dataset and table names used in paths and SQL statements."""

from __future__ import annotations

import re


def check_name(name: str) -> str:
    """Validate that ``name`` is a plain identifier and lowercase it to match the catalog."""
    if not isinstance(name, str) or not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
    return name.lower()


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for clauses that do not accept parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
