"""Small hand-built inputs for the rule and golden-run tests.

All names, keys and values here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from stratum.entities import ENTITIES
from stratum.sources.schemas import raw_schema

AS_OF = datetime(2024, 3, 5, 14, 7, 9, tzinfo=timezone.utc)
RUN_ID = "20240305140709"
CREATED = datetime(2024, 1, 1, tzinfo=timezone.utc)


def raw_frame(spark, entity: str, rows: list[tuple]):
    """Raw rows given as business values; ids count from 1."""
    full = [(i + 1, *r, CREATED) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, raw_schema(ENTITIES[entity]))


def golden_raw(spark) -> dict:
    return {
        "customers": raw_frame(
            spark,
            "customers",
            [
                ("C1", "Ana", "Roy", "34", "female", "pune", "mh", "2022-05-01", "52000", "4"),
                (" C2 ", None, "Das", "150", "M", "", None, None, "", None),
                ("  ", "Li", "Wu", "40", "MALE", "goa", "ga", "2022-01-01", "1", "1"),
                (None, "Jo", "Ng", "41", "MALE", "goa", "ga", "2022-01-01", "1", "1"),
            ],
        ),
        "products": raw_frame(
            spark,
            "products",
            [("P1", "Lamp", "home", "acme", "12.50"), ("P2", "Mug", "", None, "7.5")],
        ),
        "transactions": raw_frame(
            spark,
            "transactions",
            [
                ("T1", "C1", "P1", "2", "12.50", "2023-03-04 10:15:00"),
                ("T2", "c2", "P2", "0", "abc", None),
                ("T3", None, "P9", "3", "4.00", "2023-03-05"),
            ],
        ),
        "suppliers": raw_frame(
            spark,
            "suppliers",
            [
                ("S1", "North", " Sales@Example.com ", "delhi"),
                ("S2", "South", None, None),
                ("S3", "", "a@b", ""),
            ],
        ),
    }
