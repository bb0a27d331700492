"""From topic messages to typed rows.

One decoding rule serves every job: a payload is UTF-8 JSON; when it is NULL,
malformed or not one JSON object every field is NULL, and otherwise each leaf
of the wrong type is NULL on its own (``isobar.functions.json``). All of these
are narrow projections: no shuffle, one row out per row in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions.json import binary_text, decode_object, is_json_object, valid_utf8
from isobar.functions.time import day_parts, iso_utc_text
from isobar.schemas import PAYLOAD_FIELDS, PAYLOAD_SCHEMA, READING_SCHEMA

_DOC = "__doc"

# The payload schema as parsed: ``weather`` elements are read as variants, so an
# element that is not an object is NULL on its own instead of nulling the
# whole array, and ``description`` is typed per element.
PAYLOAD_PARSE_SCHEMA = T.StructType(
    [
        f if f.name != "weather" else T.StructField("weather", T.ArrayType(T.VariantType()))
        for f in PAYLOAD_SCHEMA.fields
    ]
)


def _description(element: Column) -> Column:
    return F.try_variant_get(element, "$.description", "string")


def _decoded(messages: DataFrame, payload: str, schema) -> DataFrame:
    raw = F.col(payload)
    return decode_object(messages, binary_text(raw), schema, _DOC, utf8_ok=valid_utf8(raw))


def weather_elements(doc: Column) -> Column:
    """``weather`` as ``array<struct<description>>``, every element kept in order; one that is no object is NULL."""

    def element(e: Column) -> Column:
        return F.when(F.schema_of_variant(e).startswith("OBJECT"), F.struct(_description(e).alias("description")))

    return F.transform(doc["weather"], element)


def decode_payload(
    messages: DataFrame, payload: str = "payload", keep: Sequence[str] = ()
) -> DataFrame:
    """The payload's five top-level fields, nested structure kept.

    Returns ``keep`` columns, then ``name, sys, main, wind, weather``. A message
    that does not decode stays as a row of NULLs.
    """
    doc = F.col(_DOC)
    fields = [weather_elements(doc).alias(f) if f == "weather" else doc[f].alias(f) for f in PAYLOAD_FIELDS]
    return _decoded(messages, payload, PAYLOAD_PARSE_SCHEMA).select(*keep, *fields)


def observation_columns(doc: Column) -> list[Column]:
    """The six observation leaves of a document decoded with ``PAYLOAD_PARSE_SCHEMA``.

    Only the first ``weather`` element counts; ``get`` gives NULL for an empty
    array where ``[0]`` would raise under ANSI mode.
    """
    return [
        doc["name"].alias("city"),
        doc["sys"]["country"].alias("country"),
        doc["main"]["temp"].alias("temperature_c"),
        doc["main"]["humidity"].alias("humidity"),
        doc["wind"]["speed"].alias("wind_speed"),
        _description(F.get(doc["weather"], 0)).alias("weather_description"),
    ]


def flatten_observations(
    messages: DataFrame, payload: str = "payload", keep: Sequence[str] = ()
) -> DataFrame:
    """``keep`` columns plus the six observation columns, one row per message."""
    return _decoded(messages, payload, PAYLOAD_PARSE_SCHEMA).select(
        *keep, *observation_columns(F.col(_DOC))
    )


def timed_readings(
    messages: DataFrame,
    payload: str = "payload",
    time_col: str = "msg_time",
    keep: Sequence[str] = (),
) -> DataFrame:
    """``event_time, city, temperature_c`` for the window jobs.

    The message time is the event time; nothing is read from the payload but the
    two leaves, so the parser uses a two-field schema.
    """
    doc = F.col(_DOC)
    return _decoded(messages, payload, READING_SCHEMA).select(
        *keep,
        F.col(time_col).alias("event_time"),
        doc["name"].alias("city"),
        doc["main"]["temp"].alias("temperature_c"),
    )


def undecodable_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """The messages whose payload is not one JSON object, columns unchanged.

    Exactly the messages that decode to all NULL fields, tested with one parse
    that builds no fields.
    """
    raw = F.col(payload)
    return messages.where(~is_json_object(binary_text(raw), valid_utf8(raw)))


def stamp_observations(observations: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``event_time`` (ISO-8601 UTC text) and the ``year, month, day`` folder keys.

    ``clock`` is one instant per row, the processing time by default; all four
    values come from the same instant, so the folder always agrees with the text.
    """
    clock = F.current_timestamp() if clock is None else clock
    stamped = observations.withColumn("__clock", clock)
    ts = F.col("__clock")
    return stamped.withColumns({"event_time": iso_utc_text(ts), **day_parts(ts)}).drop("__clock")
