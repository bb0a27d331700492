"""Column expressions shared by the operators."""

from isobar.functions.json import (
    binary_text,
    decode_object,
    is_json_object,
    is_json_text,
    json_member_text,
    valid_utf8,
)

__all__ = [
    "binary_text",
    "decode_object",
    "is_json_object",
    "is_json_text",
    "json_member_text",
    "valid_utf8",
]
