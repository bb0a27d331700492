"""Strict JSON decoding as column expressions.

``from_json`` is permissive: it reads single-quoted documents, ``NaN`` tokens and
an object followed by junk (the parser stops at the end of the first value),
and it leaves a malformed document as a row of NULLs. The jobs need one exact
rule instead: a payload decodes only when it is one JSON object, and then each
leaf of the wrong type is NULL on its own.

The rule takes one parse per text. The text is put into a JSON array before an
end marker, ``[text,marker]``, and the array is parsed with strict options. Only
when the text is exactly one value are there two elements with the marker last:
junk after a value breaks the array's syntax, a second value makes it longer, and
a text that closes the array itself hides the marker. A payload decodes when the
first element is also an object. Wrong-typed leaves stay NULL inside the element
(Spark's partial results), and of a repeated key the last value counts.

Filters over decoded leaves are best applied to stored observations (the lake)
rather than straight after decoding: Spark pushes a filter below the decoding
projection and evaluates the parse there a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parser options that make from_json reject what strict JSON rejects.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

def binary_text(payload: Column) -> Column:
    """UTF-8 bytes as text."""
    return payload.cast("string")


def valid_utf8(payload: Column) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.call_function("is_valid_utf8", payload)


_END = "__isobar_end"


def _object_before_end(text: Column, schema: T.StructType) -> Column:
    """``[text,{marker}]`` parsed as an array of ``schema`` with the marker's field added."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"{_END}"}}]'))
    marked = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    return F.from_json(wrapped, T.ArrayType(marked), STRICT_JSON_OPTIONS)


def _single_object(parsed: Column) -> Column:
    # Each element becomes "o" (object), "e" (the end marker) or "n" (anything else)
    # and the marks are joined: only a single object before the end gives "oe".
    # ``parsed`` is referenced once, so inside a filter the parse runs once per row.
    def mark(element: Column) -> Column:
        return F.when(element.isNull(), "n").when(element[_END] == _END, "e").otherwise("o")

    return F.coalesce(F.array_join(F.transform(parsed, mark), "") == "oe", F.lit(False))


def is_json_object(text: Column, utf8_ok: Column | None = None) -> Column:
    """True when ``text`` is exactly one JSON object (one parse, no leaves built)."""
    valid = _single_object(_object_before_end(text, T.StructType()))
    if utf8_ok is not None:
        valid = valid & F.coalesce(utf8_ok, F.lit(False))
    return valid


def is_json_text(text: Column) -> Column:
    """True when the text is one valid JSON value of any kind."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    parsed = F.from_json(wrapped, T.ArrayType(T.StringType()), STRICT_JSON_OPTIONS)
    ends = F.transform(parsed, lambda e: F.when(e == _END, "e").otherwise("v"))
    return F.coalesce(F.array_join(ends, "") == "ve", F.lit(False))


def decode_object(
    df: DataFrame,
    text: Column,
    schema: T.StructType,
    alias: str,
    utf8_ok: Column | None = None,
) -> DataFrame:
    """Add ``alias``: ``text`` decoded against ``schema``, NULL unless it is one JSON object.

    Leaves of the wrong type are NULL alone. ``utf8_ok`` marks rows whose
    original bytes were not UTF-8; those never decode.
    """
    parsed_name = f"__{alias}_parsed"
    staged = df.withColumn(parsed_name, _object_before_end(text, schema))
    parsed = F.col(parsed_name)
    valid = _single_object(parsed)
    if utf8_ok is not None:
        valid = valid & F.coalesce(utf8_ok, F.lit(False))
    return staged.withColumn(alias, F.when(valid, F.get(parsed, 0).dropFields(_END))).drop(parsed_name)


def json_member_text(text: Column, member: str) -> Column:
    """A top-level member of a JSON object as text; NULL for other values."""
    return F.get_json_object(text, f"$.{member}")
