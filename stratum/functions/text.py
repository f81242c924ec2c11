"""Text tests used by staging, cleansing and the audit.

Vocabulary used throughout the library:

* *missing*  -- NULL or the empty string.
* *blank*    -- NULL, empty, or only U+0020 spaces.
* *digits*   -- the untrimmed text matches ``^[0-9]+$``.
* *number*   -- the untrimmed text matches ``^[0-9]+\\.?[0-9]*$``.
* *match key* -- the text trimmed of spaces and lower-cased; business keys are
  compared this way, so ``c1`` and `` C1 `` name the same record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the load rules: whole-number text, plain decimal text, e-mail address.
DIGITS = r"^[0-9]+$"
NUMBER = r"^[0-9]+\.?[0-9]*$"
EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and NBSP stay."""
    return F.trim(_col(c))


def is_missing(c: Column | str) -> Column:
    """True for NULL or ''. Never NULL itself."""
    c = _col(c)
    return c.isNull() | (F.coalesce(c, F.lit("x")) == F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' or spaces only. Never NULL itself."""
    c = _col(c)
    return c.isNull() | (F.coalesce(F.trim(c), F.lit("x")) == F.lit(""))


def blank_to(c: Column | str, default: str) -> Column:
    """Trimmed text, or ``default`` when the value is blank."""
    return F.coalesce(F.nullif(F.trim(_col(c)), F.lit("")), F.lit(default))


def is_digits(c: Column | str) -> Column:
    """Untrimmed text is one or more ASCII digits (NULL for NULL)."""
    return _col(c).rlike(DIGITS)


def is_number(c: Column | str) -> Column:
    """Untrimmed text is a plain unsigned decimal (NULL for NULL)."""
    return _col(c).rlike(NUMBER)


def match_key(c: Column | str) -> Column:
    """Business-key form used for every key comparison: trimmed, lower-cased."""
    return F.lower(F.trim(_col(c)))


def differs(a: Column | str, b: Column | str) -> Column:
    """Text inequality that ignores case; NULL when either side is NULL."""
    return F.lower(_col(a)) != F.lower(_col(b))
