"""Readers for raw tables, check specs, runbooks and lineage manifests."""

from pipecheck.sources.tables import SALES_COLUMNS, SCHEMAS, read_stream, read_table, table_path

__all__ = ["SALES_COLUMNS", "SCHEMAS", "read_stream", "read_table", "table_path"]
