"""Repairs applied by the cleansing layer, and the row quality score.

Numbers arrive as text. A value is only read as a number after its pattern
matched, so casts here never see malformed text; a NULL from ``try_cast`` after
a match therefore means overflow and is clamped to the column's maximum.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions.text import _col, is_digits, is_number, trim_spaces

# Defaults and caps of the cleansing rules.
AGE_DEFAULT = "25"
AGE_CAPPED = "65"
AGE_MAX = 100
MONEY_DEFAULT = Decimal("10.00")
MONEY_MAX = Decimal("99999999.99")  # largest decimal(10,2)
QUANTITY_DEFAULT = 1
QUANTITY_MAX = 2147483647  # largest int
AMOUNT_MAX = Decimal("999999999999.99")  # largest decimal(14,2)


def digit_value(c: Column | str) -> Column:
    """Magnitude of digit text as a double (exact for the small values compared).

    NULL unless the text is digits. Very long digit strings become large doubles
    rather than NULL, so overflow still compares as "above".
    """
    c = _col(c)
    return F.when(is_digits(c), c.try_cast("double"))


def repair_age(c: Column | str) -> Column:
    """Missing, non-digit or zero ages become '25'; ages above 100 become '65'."""
    c = _col(c)
    v = digit_value(c)
    return (
        F.when(c.isNull() | ~is_digits(c) | (v == 0), F.lit(AGE_DEFAULT))
        .when(v > AGE_MAX, F.lit(AGE_CAPPED))
        .otherwise(c)
    )


def normalize_gender(c: Column | str) -> Column:
    """M/MALE -> MALE, F/FEMALE -> FEMALE, anything else (NULL too) -> OTHER."""
    u = F.upper(trim_spaces(c))
    return (
        F.when(u.isin("M", "MALE"), F.lit("MALE"))
        .when(u.isin("F", "FEMALE"), F.lit("FEMALE"))
        .otherwise(F.lit("OTHER"))
    )


def money_cents(c: Column | str, strict: bool = False) -> Column:
    """Number text rounded half up to cents, capped at 99999999.99.

    NULL when the text is not a number. With ``strict`` an overflowing value
    raises instead of being capped.
    """
    c = _col(c)
    rounded = c.try_cast("decimal(38,2)")
    cap = F.lit(MONEY_MAX).cast("decimal(38,2)")
    if strict:
        over = F.raise_error(F.concat(F.lit("money value out of range: "), c))
        capped = F.when(rounded.isNull() | (rounded > cap), over).otherwise(rounded)
    else:
        capped = F.least(F.coalesce(rounded, cap), cap)
    return F.when(is_number(c), capped)


def repair_money(c: Column | str, strict: bool = False) -> Column:
    """decimal(10,2): the rounded number, or 10.00 when missing, malformed or zero."""
    v = money_cents(c, strict)
    return (
        F.when(v > 0, v)
        .otherwise(F.lit(MONEY_DEFAULT))
        .cast("decimal(10,2)")
    )


def repair_quantity(c: Column | str, strict: bool = False) -> Column:
    """int: the digit value (capped at 2147483647), or 1 when missing, malformed or 0."""
    c = _col(c)
    n = c.try_cast("bigint")
    if strict:
        over = F.raise_error(F.concat(F.lit("quantity out of range: "), c))
        capped = F.when(n.isNull() | (n > QUANTITY_MAX), over).otherwise(n)
    else:
        capped = F.least(F.coalesce(n, F.lit(QUANTITY_MAX).cast("bigint")), F.lit(QUANTITY_MAX))
    v = F.when(is_digits(c), capped)
    return F.when(v > 0, v).otherwise(F.lit(QUANTITY_DEFAULT)).cast("int")


def parse_sale_date(c: Column | str, strict: bool = False) -> Column:
    """Sale date from free text.

    Takes the text before the first space, drops any ``T...`` time suffix, then
    reads ``yyyy-M-d`` with '-', '/' or '.' separators, or ``yyyyMMdd``.
    Impossible dates and every other shape give NULL; with ``strict`` they raise.
    """
    c = _col(c)
    head = F.substring_index(F.substring_index(c, " ", 1), "T", 1)
    ymd = head.rlike(r"^[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}$")
    compact = head.rlike(r"^[0-9]{8}$")
    parsed = F.when(
        ymd, F.try_to_date(F.regexp_replace(head, r"[/.]", "-"), "yyyy-M-d")
    ).when(compact, F.try_to_date(head, "yyyyMMdd"))
    if strict:
        return F.when(
            c.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("unreadable sale date: "), c)).cast("date"),
        ).otherwise(parsed)
    return parsed


def score(checks: list[Column], points: int = 2) -> Column:
    """Quality score as decimal text: ``points`` per check that is true."""
    total = F.lit(0)
    for check in checks:
        total = total + F.when(check, F.lit(points)).otherwise(F.lit(0))
    return total.cast("string")
