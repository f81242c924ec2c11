"""Declarations of the four retail entities.

An entity names its raw table, its business key, its text columns with their
declared widths, and the columns that staging trims. Operators read these
declarations instead of hard-coding column lists, so the same code loads any
entity declared the same way.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    name: str  # 'customers', used as table_name in findings
    key: str  # business key column
    columns: tuple[tuple[str, int], ...]  # business columns with declared widths
    trimmed: tuple[str, ...]  # columns staging trims

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staging_table(self) -> str:
        return f"staging_{self.name}"

    @property
    def ods_table(self) -> str:
        return f"ods_{self.name}"

    @property
    def business_columns(self) -> list[str]:
        return [c for c, _ in self.columns]


# Business columns of each raw table with their declared widths in characters.
CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    columns=(
        ("customer_id", 50),
        ("first_name", 100),
        ("last_name", 100),
        ("age", 20),
        ("gender", 20),
        ("city", 100),
        ("state", 100),
        ("registration_date", 50),
        ("annual_income", 50),
        ("total_orders", 50),
    ),
    trimmed=("customer_id", "first_name", "last_name"),
)

PRODUCTS = Entity(
    name="products",
    key="product_id",
    columns=(
        ("product_id", 50),
        ("product_name", 200),
        ("category", 100),
        ("brand", 100),
        ("price", 50),
    ),
    trimmed=("product_id", "product_name"),
)

TRANSACTIONS = Entity(
    name="transactions",
    key="transaction_id",
    columns=(
        ("transaction_id", 50),
        ("customer_id", 50),
        ("product_id", 50),
        ("quantity", 50),
        ("unit_price", 50),
        ("transaction_date", 100),
    ),
    trimmed=("transaction_id", "customer_id", "product_id"),
)

SUPPLIERS = Entity(
    name="suppliers",
    key="supplier_id",
    columns=(
        ("supplier_id", 50),
        ("supplier_name", 200),
        ("email", 200),
        ("city", 100),
    ),
    trimmed=("supplier_id", "supplier_name"),
)

ENTITIES: dict[str, Entity] = {
    e.name: e for e in (CUSTOMERS, PRODUCTS, TRANSACTIONS, SUPPLIERS)
}
