"""Keys that many sales and many dimension rows share: what the fact and its reports return."""

from __future__ import annotations

import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stratum.operators import cleanse as cl
from stratum.operators import staging as st
from stratum.operators import star
from stratum.plans.joins import materialize
from stratum.sources import parquet_files
from stratum.sources.warehouse import Warehouse
from tests.helpers import AS_OF, raw_frame


@pytest.fixture(scope="module")
def store(spark):
    # Made-up rows: 30 customers and 4 products share a key with half of the sales; some sales match nothing.
    raw = {
        "customers": [("UNKNOWN" if i < 30 else f"C{i}", "A", "B", "30", "M", "x", f"s{i % 3}", "2022-01-01", "1", "1") for i in range(40)],
        "products": [("p0" if i < 4 else f"P{i}", "Lamp", f"c{i % 3}", "b", "2.50") for i in range(8)],
        "transactions": [
            (f"T{i}", None if i % 2 else f"C{i % 50}", f"P{i % 10}", str(i % 4 + 1), f"{i % 7 + 1}.25", f"2024-0{i % 3 + 1}-02" if i % 11 else "x")
            for i in range(200)
        ],
    }
    ods = cl.cleanse_all(st.stage_all({name: raw_frame(spark, name, rows) for name, rows in raw.items()}, AS_OF), AS_OF)
    return ods["transactions"], materialize(star.dim_customer(ods["customers"])), materialize(star.dim_product(ods["products"]))


@pytest.mark.parametrize("bound", [0, 1000])
def test_fact_keeps_every_pair_in_order(store, bound):
    sales, customers, products = store
    keys = [(customers, "customer_id", "customer_key"), (products, "product_id", "product_key")]
    plain = sales
    for dim, field, key in keys:
        plain = plain.join(dim.select(F.lower(field).alias("_k"), key), F.lower(sales[field]) == F.col("_k"), "left").drop("_k")
    first = (lambda v: (v is not None, v or 0))
    want = sorted(((r.id, first(r.customer_key), first(r.product_key), r.transaction_id) for r in plain.collect()))
    got = star.fact_sales(sales, customers, products, max_broadcast_rows=bound).orderBy("sale_key").collect()
    assert [r.sale_key for r in got] == list(range(1, len(want) + 1))
    assert [(first(r.customer_key), first(r.product_key), r.transaction_id) for r in got] == [w[1:] for w in want]


def test_rows_of_the_fact_decide_its_tasks(store):
    fact = materialize(star.fact_sales(*store))
    spread = star.fact_sales(*store, rows_per_task=fact.count() // 20)
    assert spread.rdd.getNumPartitions() == 20
    per_task = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert max(per_task) < fact.count() / 4
    assert sorted(map(str, spread.collect())) == sorted(map(str, fact.collect()))


def test_stored_fact_and_mart_hold_every_row(spark, store, monkeypatch):
    sales, customers, products = store
    want = sorted(map(str, star.fact_sales(sales, customers, products).collect()))
    monkeypatch.setattr(star, "BLOCK_KEYS", 7)  # the 30 customers of one key come in five blocks
    wh = Warehouse.in_shared_folder(spark)
    fact, n = wh.refresh_from_files(star.fact_files(star.fact_blocks(sales, customers, products)), "fact_sales")
    mart, n_mart = star.mart_finance_sales(wh)
    assert n == n_mart == len(want)
    assert sorted(map(str, fact.collect())) == sorted(map(str, mart.collect())) == want
    wh.refresh_from_files(star.fact_files(star.fact_blocks(sales.limit(0), customers, products)), "fact_sales")
    assert star.mart_finance_sales(wh)[0].count() == 0


def test_rows_are_unfolded_in_bounded_batches(spark, store, monkeypatch):
    blocks = pa.Table.from_batches(star.fact_blocks(*store).toArrow().to_batches()).combine_chunks().to_batches()
    monkeypatch.setattr(star, "UNFOLDED_ROWS", 300)
    batches = list(star.unfold(blocks))
    assert max(map(len, batches)) <= 300 and sum(map(len, batches)) == star.fact_sales(*store).count()
    monkeypatch.setattr(parquet_files, "GROUP_ROWS", 500)
    monkeypatch.setattr(parquet_files, "FILE_ROWS", 1000)
    files = [b.column("content")[0].as_py() for b in parquet_files.parquet_files(batches, "sale_key")]
    assert len(files) > 2
    keys = [k for f in files for k in pq.read_table(io.BytesIO(f))["sale_key"].to_pylist()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
