"""Column expressions shared by every layer.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from stratum.functions.text import (
    DIGITS,
    EMAIL,
    NUMBER,
    blank_to,
    differs,
    is_blank,
    is_digits,
    is_missing,
    is_number,
    match_key,
    trim_spaces,
)
from stratum.functions.repair import (
    digit_value,
    money_cents,
    normalize_gender,
    parse_sale_date,
    repair_age,
    repair_money,
    repair_quantity,
    score,
)

__all__ = [
    "DIGITS",
    "EMAIL",
    "NUMBER",
    "blank_to",
    "differs",
    "digit_value",
    "is_blank",
    "is_digits",
    "is_missing",
    "is_number",
    "match_key",
    "money_cents",
    "normalize_gender",
    "parse_sale_date",
    "repair_age",
    "repair_money",
    "repair_quantity",
    "score",
    "trim_spaces",
]
