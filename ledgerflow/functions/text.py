"""Text comparison and row-key rendering.

Names and brands in the normalized store compare the way the store's collation does: case,
accents and trailing spaces are ignored, leading spaces count. Spark's built-in
``UNICODE_CI_AI_RTRIM`` collation gives exactly that. Document fields compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI_RTRIM"


def collated(col: Column | str) -> Column:
    return F.collate(F.col(col) if isinstance(col, str) else col, COLLATION)


def same_text(col: Column | str, value: str) -> Column:
    """Collated equality with a literal; null never matches."""
    return collated(col) == F.lit(value)


def row_key(*cols: str | Column) -> Column:
    """Key columns rendered as text joined by ``|``; a null part renders as empty text."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("|", *parts) if len(parts) > 1 else parts[0]
