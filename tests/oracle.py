"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        return ("num", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 9))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", str(Decimal(v).normalize()))
    return (type(v).__name__, v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, sql: str, source_dir: str, drop: tuple[str, ...] = ()) -> int:
    """Multiset equality of rows; columns in ``drop`` are left out of both."""
    con = duck(source_dir)
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    assert [c for c in df.columns if c not in drop] == cols, (df.columns, rel.columns)
    got = Counter(rows_of_spark(df.select(*cols)))
    want = Counter(
        tuple(_norm(v) for v in r)
        for r in con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    )
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    return sum(want.values())
