"""Sources and sinks: tables, text files, whole files, SequenceFiles and
delimited or routed text output."""

from linemill.sources.delimited import delimited_line, write_delimited_text, write_routed_text
from linemill.sources.files import (
    file_digests,
    read_sequence_file,
    read_sequence_files,
    scan_whole_files,
    write_sequence_file,
)
from linemill.sources.tables import read_table, table_path
from linemill.sources.text import scan_key_value_text, scan_text_files

__all__ = [
    "delimited_line",
    "file_digests",
    "read_sequence_file",
    "read_sequence_files",
    "read_table",
    "scan_key_value_text",
    "scan_text_files",
    "scan_whole_files",
    "table_path",
    "write_delimited_text",
    "write_routed_text",
    "write_sequence_file",
]