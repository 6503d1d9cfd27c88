"""Readers and writers: raw feeds, CSV files, stored tables, JDBC and exports."""

from tidyload.sources.feeds import read_feed, read_order_store, Tables
from tidyload.sources.csv import read_csv
from tidyload.sources.tables import Warehouse, append, create_tables, read_table

__all__ = ["read_feed", "read_order_store", "Tables", "read_csv", "Warehouse", "append",
           "create_tables", "read_table"]
