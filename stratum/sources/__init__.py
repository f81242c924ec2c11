"""Schemas, raw readers and the warehouse storage layout."""

from stratum.sources.raw import read_raw, read_raw_tables, read_table
from stratum.sources.warehouse import Warehouse

__all__ = ["Warehouse", "read_raw", "read_raw_tables", "read_table"]
