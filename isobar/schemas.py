"""Schemas shared by every job.

The payload schema is applied on read: unknown keys are ignored and every field
is nullable. The observation, window and envelope column lists fix the output
shape of the jobs.
"""

from pyspark.sql import types as T

# The weather API document as the jobs read it: six leaves of a larger document.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("sys", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("humidity", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
        T.StructField(
            "weather",
            T.ArrayType(T.StructType([T.StructField("description", T.StringType())])),
        ),
    ]
)

# The two leaves the window jobs need; a narrower schema parses faster.
READING_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("main", T.StructType([T.StructField("temp", T.DoubleType())])),
    ]
)

PAYLOAD_FIELDS = ["name", "sys", "main", "wind", "weather"]

OBSERVATION_COLUMNS = [
    "city",
    "country",
    "temperature_c",
    "humidity",
    "wind_speed",
    "weather_description",
]

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("weather_description", T.StringType()),
    ]
)

# One archived record: an observation plus its stamp as ISO-8601 text.
ARCHIVE_RECORD_SCHEMA = T.StructType(
    OBSERVATION_SCHEMA.fields + [T.StructField("event_time", T.StringType())]
)

DAY_PARTITIONS = ["year", "month", "day"]

# The archive as read back: record fields, then the folder's partition values as text.
ARCHIVE_TABLE_SCHEMA = T.StructType(
    ARCHIVE_RECORD_SCHEMA.fields
    + [T.StructField(name, T.StringType()) for name in DAY_PARTITIONS]
)

# A topic message as every reader receives it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

EVENT_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)

CITY_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("avg_temp_c", T.DoubleType()),
    ]
)

COUNTED_CITY_WINDOW_SCHEMA = T.StructType(
    [
        *CITY_WINDOW_SCHEMA.fields[:3],
        T.StructField("messages", T.LongType()),
        T.StructField("avg_temp_c", T.DoubleType()),
    ]
)

# An accepted response and the message that followed it.
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
