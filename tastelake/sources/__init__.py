"""Readers and writers: raw inputs, lake tables, CSV export, partitioned writes."""

from tastelake.sources.views import register_lake, sql_over
from tastelake.sources.raw import load_input, read_raw, read_csv_by_header, read_json_lines
from tastelake.sources.lake import (
    read_lake_table, write_lake_table, write_partitioned, reload_partitions, scratch_path,
    materialize,
)

__all__ = [
    "load_input", "read_raw", "read_csv_by_header", "read_json_lines",
    "read_lake_table", "write_lake_table", "write_partitioned", "reload_partitions",
    "scratch_path", "materialize", "register_lake", "sql_over",
]
