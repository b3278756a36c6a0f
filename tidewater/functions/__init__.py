"""Column expressions: tokenizing, UTF-8 decoding, batch and window clocks."""

from tidewater.functions.text import (
    java_split_tokens,
    normalized_tokens,
    split_text_lines,
    split_line_breaks,
    utf8_byte_length,
)
from tidewater.functions.time import (
    batch_id,
    batch_start,
    floor_div,
    window_end_indexes,
    micros_since,
)
from tidewater.functions.utf8 import decode_utf8, is_valid_utf8, first_bad_utf8_byte

__all__ = [
    "java_split_tokens",
    "normalized_tokens",
    "split_text_lines",
    "split_line_breaks",
    "utf8_byte_length",
    "batch_id",
    "batch_start",
    "floor_div",
    "window_end_indexes",
    "micros_since",
    "decode_utf8",
    "is_valid_utf8",
    "first_bad_utf8_byte",
]
