"""The cleansing rules as table transforms that work on any DataFrame.

The entity cleansers use the column expressions directly in one fused
projection; these transforms apply the same rules to other tables declared
the same way. Defaults are the load's defaults unless given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import (
    blank_to,
    normalize_gender as gender_expr,
    repair_age as age_expr,
    repair_money as money_expr,
    repair_quantity as quantity_expr,
    score,
)


def fill_blank(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Trim each column; a blank value (NULL, '' or spaces) takes its default."""
    return df.withColumns({c: blank_to(c, d) for c, d in defaults.items()})


def normalize_case(df: DataFrame, defaults: dict[str, str], case: str = "upper") -> DataFrame:
    """:func:`fill_blank`, then upper- or lower-case the result."""
    fn = {"upper": F.upper, "lower": F.lower}[case]
    return df.withColumns({c: fn(blank_to(c, d)) for c, d in defaults.items()})


def repair_age(df: DataFrame, column: str = "age") -> DataFrame:
    """Missing, non-digit or zero ages to '25'; above 100 to '65'."""
    return df.withColumn(column, age_expr(column))


def normalize_gender(df: DataFrame, column: str = "gender") -> DataFrame:
    """MALE, FEMALE or OTHER."""
    return df.withColumn(column, gender_expr(column))


def repair_money(df: DataFrame, column: str, strict: bool = False) -> DataFrame:
    """decimal(10,2), 10.00 when missing, malformed or zero after rounding."""
    return df.withColumn(column, money_expr(column, strict))


def repair_quantity(df: DataFrame, column: str = "quantity", strict: bool = False) -> DataFrame:
    """int, 1 when missing, malformed or zero."""
    return df.withColumn(column, quantity_expr(column, strict))


def score_rows(
    df: DataFrame, checks: list[Column], points: int = 2, name: str = "data_quality_score"
) -> DataFrame:
    """Add a text score of ``points`` per check that holds (judge on values before repair)."""
    return df.withColumn(name, score(checks, points))
