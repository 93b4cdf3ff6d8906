"""Text column helpers that reproduce Python's str.strip() on the JVM.

Spark's trim() removes only spaces. Python's strip() removes every Unicode whitespace character,
including tab, newline, no-break space and the separators \\x1c-\\x1f. The Java pattern below is the
same set: (?U) turns \\s into Unicode White_Space and the class adds \\x1c-\\x1f.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes, as a Java regex class.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+$"
_BLANK_PATTERN = r"(?U)^" + WHITESPACE_CLASS + r"*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Leading and trailing Unicode whitespace removed, like Python's str.strip()."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def is_blank(c) -> Column:
    """True for null, '' or whitespace-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(_BLANK_PATTERN)


def has_text(c) -> Column:
    """True for text that is non-empty after strip (never null)."""
    return ~is_blank(c)


def first_non_empty(*cols) -> Column:
    """First value that is neither null nor ''. Whitespace-only text counts as a value."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])


def join_tokens(tokens: Column) -> Column:
    """Join an array<struct<token_index, text>> in token order with one space; '' for none."""
    ordered = F.array_sort(tokens)
    return F.coalesce(F.array_join(F.transform(ordered, lambda t: t["text"]), " "), F.lit(""))
