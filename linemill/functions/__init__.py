"""Column expressions: splitting, decoding, parsing and routing."""

from linemill.functions.columns import as_column, byte_length, sha256_hex
from linemill.functions.parsing import (
    log_hour_from_path,
    order_line_record,
    traffic_log_record,
    traffic_summary_record,
)
from linemill.functions.text import (
    drop_final_cr,
    key_before,
    key_before_space,
    space_tokens,
    split_fields,
    text_lines,
    utf8_text,
    value_after,
    value_after_space,
)

__all__ = [
    "as_column",
    "byte_length",
    "drop_final_cr",
    "key_before",
    "key_before_space",
    "log_hour_from_path",
    "order_line_record",
    "sha256_hex",
    "space_tokens",
    "split_fields",
    "text_lines",
    "traffic_log_record",
    "traffic_summary_record",
    "utf8_text",
    "value_after",
    "value_after_space",
]
