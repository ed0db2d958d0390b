"""File-name matching with shell-style patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_to_java_regex(pattern: str) -> str:
    """Translate a case-sensitive shell pattern ('*' any text, '?' one
    character) to an anchored Java regex matching the whole name."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            # Java regex treats a backslash before any non-letter as a literal.
            out.append("\\" + ch)
    return "(?s)^" + "".join(out) + "$"


def glob_matches(name: Column | str, pattern: str) -> Column:
    """True when the whole name matches the shell pattern."""
    col = F.col(name) if isinstance(name, str) else name
    return col.rlike(glob_to_java_regex(pattern))
