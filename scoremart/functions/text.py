"""String helpers for member names and module codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: str | Column) -> Column:
    """Text after the last '/', or the whole name when it has none."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def canonical_code(code: str | Column) -> Column:
    """A module code with outer blanks removed and letters upper-cased."""
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.trim(c))
