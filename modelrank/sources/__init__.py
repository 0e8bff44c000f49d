"""Readers and writers: Parquet tables, raw log text, CSV, comma-joined text, models."""
from modelrank.sources.tables import read_table
from modelrank.sources.textlog import read_log_lines, read_log_table
from modelrank.sources.text_sink import joined_text_lines, write_joined_text

__all__ = [
    
    "read_table", "read_log_lines", "read_log_table", "joined_text_lines",
    "write_joined_text",
]
