"""Column expressions for decoding, splitting, keying and rendering log records."""

from logferry.functions.text import (
    bad_utf8_sequences,
    decode_utf8,
    is_valid_record,
    payload_lines,
    row_key,
    split_fields,
    utc_hour,
)
from logferry.functions.render import (
    bracketed_row,
    delimited_row,
    keyed_row_json,
    keyed_row_summary,
    trace_line,
)

__all__ = [
    "bad_utf8_sequences",
    "decode_utf8",
    "is_valid_record",
    "payload_lines",
    "row_key",
    "split_fields",
    "utc_hour",
    "bracketed_row",
    "delimited_row",
    "keyed_row_json",
    "keyed_row_summary",
    "trace_line",
]
