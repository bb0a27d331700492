"""Reference SQL for DuckDB, an independent statement of what the jobs compute.

Each constant is one query over the recorded tables registered as views under
their table names (``weather_messages``, ``api_responses``, ``archive_objects``).
Tests run them in DuckDB and compare with the Spark jobs. DuckDB's JSON reader
is more lenient than the jobs' decoding rule on some malformed documents (a
``NaN`` token, a trailing comma); the Python decoder in the tests covers those.
"""

# Messages decoded by the shared rule: ``j`` holds the payload text when it is one
# JSON object, else NULL; the six observation leaves follow the typing rules.
_DECODED = """
src AS (
  SELECT topic_partition, topic_offset, timezone('UTC', msg_time) AS msg_time,
         try(decode(payload)) AS s
  FROM weather_messages
),
doc AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j
  FROM src
),
obs AS (
  SELECT topic_partition, topic_offset, msg_time, j,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name')
         WHEN json_type(j, '$.name') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN json_extract(j, '$.name')::VARCHAR END AS city,
    CASE WHEN json_type(j, '$.sys.country') = 'VARCHAR' THEN json_extract_string(j, '$.sys.country')
         WHEN json_type(j, '$.sys.country') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN json_extract(j, '$.sys.country')::VARCHAR END AS country,
    CASE WHEN json_type(j, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN json_extract(j, '$.main.temp')::DOUBLE END AS temperature_c,
    CASE WHEN json_type(j, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
          AND json_extract(j, '$.main.humidity')::HUGEINT BETWEEN -2147483648 AND 2147483647
           THEN json_extract(j, '$.main.humidity')::INTEGER END AS humidity,
    CASE WHEN json_type(j, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN json_extract(j, '$.wind.speed')::DOUBLE END AS wind_speed,
    CASE WHEN json_type(j, '$.weather[0].description') = 'VARCHAR'
           THEN json_extract_string(j, '$.weather[0].description')
         WHEN json_type(j, '$.weather[0].description') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN json_extract(j, '$.weather[0].description')::VARCHAR END AS weather_description
  FROM doc
)"""

FLATTENED_OBSERVATIONS_SQL = f"""
WITH {_DECODED}
SELECT topic_partition, topic_offset, city, country, temperature_c, humidity, wind_speed, weather_description
FROM obs
"""

TIMED_READINGS_SQL = f"""
WITH {_DECODED}
SELECT topic_partition, topic_offset, msg_time AS event_time, city, temperature_c FROM obs
"""

UNDECODABLE_MESSAGES_SQL = f"""
WITH {_DECODED}
SELECT m.topic_partition, m.topic_offset, timezone('UTC', m.msg_time) AS msg_time, m.payload
FROM weather_messages m JOIN doc d USING (topic_partition, topic_offset)
WHERE d.j IS NULL
"""

STAMPED_OBSERVATIONS_SQL = f"""
WITH {_DECODED}
SELECT topic_partition, topic_offset, city, country, temperature_c, humidity, wind_speed, weather_description,
       strftime(msg_time, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS event_time,
       strftime(msg_time, '%Y') AS year, strftime(msg_time, '%m') AS month, strftime(msg_time, '%d') AS day
FROM obs
"""

_EVENT_WINDOWS = """
event_windows AS (
  SELECT time_bucket(INTERVAL 10 SECOND, msg_time) AS window_start,
         time_bucket(INTERVAL 10 SECOND, msg_time) + INTERVAL 10 SECOND AS window_end,
         count(*) AS events
  FROM src GROUP BY 1, 2
)"""

_CITY_WINDOWS = """
city_windows AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, msg_time) AS window_start,
         time_bucket(INTERVAL 1 MINUTE, msg_time) + INTERVAL 1 MINUTE AS window_end,
         city, avg(temperature_c) AS avg_temp_c
  FROM obs GROUP BY 1, 2, 3
)"""

_WATERMARK = "(SELECT date_trunc('millisecond', max(msg_time)) - INTERVAL 2 MINUTE FROM src)"

EVENT_COUNTS_BACKFILL_SQL = f"""
WITH {_DECODED}, {_EVENT_WINDOWS}
SELECT * FROM event_windows
"""

CITY_MINUTE_MEANS_BACKFILL_SQL = f"""
WITH {_DECODED}, {_CITY_WINDOWS}
SELECT * FROM city_windows
"""

CLOSED_EVENT_WINDOWS_SQL = f"""
WITH {_DECODED}, {_EVENT_WINDOWS}
SELECT * FROM event_windows WHERE window_end <= {_WATERMARK}
"""

CLOSED_CITY_WINDOWS_SQL = f"""
WITH {_DECODED}, {_CITY_WINDOWS}
SELECT * FROM city_windows WHERE window_end <= {_WATERMARK}
"""

_STORED = f"""{_DECODED}, {_EVENT_WINDOWS}, {_CITY_WINDOWS},
stored_events AS (SELECT * FROM event_windows WHERE window_end <= {_WATERMARK}),
stored_cities AS (SELECT * FROM city_windows WHERE window_end <= {_WATERMARK})"""

CITY_LIST_SQL = f"""
WITH {_STORED}
SELECT DISTINCT city FROM stored_cities ORDER BY city NULLS LAST
"""

DASHBOARD_KPIS_SQL = f"""
WITH {_STORED}
SELECT (SELECT count(*) FROM stored_events) AS total_windows,
       (SELECT count(*) FROM stored_cities) AS total_rows,
       coalesce((SELECT arg_max(events, window_start) FROM stored_events), 0) AS latest_events
"""

RECENT_EVENT_WINDOWS_SQL = f"""
WITH {_STORED}
SELECT * FROM (SELECT * FROM stored_events ORDER BY window_start DESC LIMIT 300) ORDER BY window_start
"""

RECENT_CITY_WINDOWS_SQL = f"""
WITH {_STORED}
SELECT * FROM (SELECT * FROM stored_cities ORDER BY window_start DESC, city ASC NULLS LAST LIMIT 300)
ORDER BY window_start, city NULLS LAST
"""

_LATEST = """
latest AS (
  SELECT city, arg_max(avg_temp_c, window_start) FILTER (WHERE avg_temp_c IS NOT NULL) AS avg_temp_c
  FROM stored_cities GROUP BY city
)"""

LATEST_PER_CITY_SQL = f"""
WITH {_STORED}, {_LATEST}
SELECT * FROM latest ORDER BY avg_temp_c DESC NULLS LAST, city ASC NULLS LAST
"""

HOTTEST_CITIES_SQL = f"""
WITH {_STORED}, {_LATEST}
SELECT * FROM latest ORDER BY avg_temp_c DESC NULLS LAST, city ASC NULLS LAST LIMIT 10
"""

FORWARD_FILLED_CITY_MEANS_SQL = f"""
WITH {_STORED}
SELECT window_start, window_end, city,
       last_value(avg_temp_c IGNORE NULLS) OVER (PARTITION BY city ORDER BY window_start
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_temp_c
FROM stored_cities
"""

BACKWARD_FILLED_CITY_MEANS_SQL = f"""
WITH {_STORED}
SELECT window_start, window_end, city,
       first_value(avg_temp_c IGNORE NULLS) OVER (PARTITION BY city ORDER BY window_start
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS avg_temp_c
FROM stored_cities
"""

_TREND_FROM = """
present AS (SELECT window_start, city, max(avg_temp_c) AS v FROM base
            WHERE city IS NOT NULL AND avg_temp_c IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT t.window_start, c.city FROM (SELECT DISTINCT window_start FROM present) t,
         (SELECT DISTINCT city FROM present) c),
cells AS (SELECT g.window_start, g.city, p.v FROM grid g LEFT JOIN present p USING (window_start, city)),
filled AS (
  SELECT window_start, city,
    coalesce(
      last_value(v IGNORE NULLS) OVER (PARTITION BY city ORDER BY window_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(v IGNORE NULLS) OVER (PARTITION BY city ORDER BY window_start
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS avg_temp_c
  FROM cells
)
SELECT * FROM filled"""

CITY_TREND_SQL = f"""
WITH {_STORED},
base AS (SELECT * FROM stored_cities ORDER BY window_start DESC, city ASC NULLS LAST LIMIT 300),
{_TREND_FROM}
"""

CITY_TREND_FULL_SQL = f"""
WITH {_STORED},
base AS (SELECT * FROM stored_cities),
{_TREND_FROM}
"""

FETCH_ERRORS_SQL = """
WITH r AS (
  SELECT *, body IS NOT NULL AND json_valid(body) AS is_json FROM api_responses
)
SELECT request_id, city, status,
       CASE WHEN status IS NOT NULL AND status <> 200 AND is_json THEN 'api' ELSE 'script' END AS kind,
       CASE WHEN status IS NOT NULL AND status <> 200 AND is_json THEN
              CASE WHEN json_type(body, '$.message') = 'VARCHAR' THEN json_extract_string(body, '$.message')
                   WHEN json_type(body, '$.message') = 'NULL' THEN NULL
                   ELSE json_extract(body, '$.message')::VARCHAR END
            ELSE error END AS message
FROM r
WHERE NOT coalesce(status = 200 AND is_json, false)
"""

ARCHIVE_RECORDS_SQL = """
WITH o AS (
  SELECT object_name,
         CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN content END AS j
  FROM archive_objects
)
SELECT object_name,
  CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city')
       WHEN json_type(j, '$.city') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.city')::VARCHAR END AS city,
  CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN json_extract_string(j, '$.country')
       WHEN json_type(j, '$.country') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.country')::VARCHAR END AS country,
  CASE WHEN json_type(j, '$.temperature_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(j, '$.temperature_c')::DOUBLE END AS temperature_c,
  CASE WHEN json_type(j, '$.humidity') IN ('BIGINT', 'UBIGINT')
        AND json_extract(j, '$.humidity')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(j, '$.humidity')::INTEGER END AS humidity,
  CASE WHEN json_type(j, '$.wind_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(j, '$.wind_speed')::DOUBLE END AS wind_speed,
  CASE WHEN json_type(j, '$.weather_description') = 'VARCHAR' THEN json_extract_string(j, '$.weather_description')
       WHEN json_type(j, '$.weather_description') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(j, '$.weather_description')::VARCHAR END AS weather_description,
  CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN json_extract_string(j, '$.event_time') END AS event_time,
  regexp_extract(object_name, 'year=([^/]*)/month=([^/]*)/day=([^/]*)/', 1) AS year,
  regexp_extract(object_name, 'year=([^/]*)/month=([^/]*)/day=([^/]*)/', 2) AS month,
  regexp_extract(object_name, 'year=([^/]*)/month=([^/]*)/day=([^/]*)/', 3) AS day
FROM o
"""

ARCHIVE_CITY_MEANS_SQL = f"""
WITH rec AS ({ARCHIVE_RECORDS_SQL})
SELECT city, avg(temperature_c) AS avg_temp_c FROM rec GROUP BY city
"""

ARCHIVE_DAY_MISMATCH_SQL = f"""
WITH rec AS ({ARCHIVE_RECORDS_SQL}),
d AS (
  SELECT object_name, event_time,
         try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d')::DATE AS folder_date,
         CASE WHEN regexp_matches(event_time, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?([+-]\\d{{2}}:\\d{{2}}|Z)$')
              THEN (timezone('UTC', try_cast(event_time AS TIMESTAMPTZ)))::DATE END AS event_date
  FROM rec
)
SELECT * FROM d WHERE event_date IS NOT NULL AND folder_date IS DISTINCT FROM event_date
"""

LANDED_CITY_MEANS_SQL = f"""
WITH {_DECODED}
SELECT city, avg(temperature_c) AS avg_temp_c FROM obs GROUP BY city
"""

RESPONSE_OBSERVATIONS_SQL = """
WITH a AS (
  SELECT request_id, timezone('UTC', requested_at) AS requested_at,
         CASE WHEN json_type(body) = 'OBJECT' THEN body END AS j
  FROM api_responses WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
)
SELECT request_id, requested_at,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name')
       WHEN json_type(j, '$.name') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.name')::VARCHAR END AS city,
  CASE WHEN json_type(j, '$.sys.country') = 'VARCHAR' THEN json_extract_string(j, '$.sys.country')
       WHEN json_type(j, '$.sys.country') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.sys.country')::VARCHAR END AS country,
  CASE WHEN json_type(j, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.main.temp')::DOUBLE END AS temperature_c,
  CASE WHEN json_type(j, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
        AND json_extract(j, '$.main.humidity')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(j, '$.main.humidity')::INTEGER END AS humidity,
  CASE WHEN json_type(j, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.wind.speed')::DOUBLE END AS wind_speed,
  CASE WHEN json_type(j, '$.weather[0].description') = 'VARCHAR' THEN json_extract_string(j, '$.weather[0].description')
       WHEN json_type(j, '$.weather[0].description') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(j, '$.weather[0].description')::VARCHAR END AS weather_description
FROM a
"""

# The busiest city: the one decoded from the most messages, ties to the smallest name.
_BUSIEST = """
busiest AS (SELECT city FROM obs WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)"""

RECENT_CITY_WINDOWS_OF_BUSIEST_CITY_SQL = f"""
WITH {_STORED}, {_BUSIEST}
SELECT * FROM (SELECT * FROM stored_cities ORDER BY window_start DESC, city ASC NULLS LAST LIMIT 300)
WHERE city = (SELECT city FROM busiest) ORDER BY window_start, city
"""

CITY_WINDOWS_OF_BUSIEST_CITY_SQL = f"""
WITH {_STORED}, {_BUSIEST}
SELECT * FROM stored_cities WHERE city = (SELECT city FROM busiest)
"""

LATEST_OF_BUSIEST_CITY_SQL = f"""
WITH {_STORED}, {_LATEST}, {_BUSIEST}
SELECT * FROM latest WHERE city = (SELECT city FROM busiest)
"""

HOTTEST_CITIES_THEN_BUSIEST_CITY_SQL = f"""
WITH {_STORED}, {_LATEST}, {_BUSIEST}
SELECT * FROM (SELECT * FROM latest ORDER BY avg_temp_c DESC NULLS LAST, city ASC NULLS LAST LIMIT 10)
WHERE city = (SELECT city FROM busiest)
"""

CITY_TREND_OF_BUSIEST_CITY_SQL = f"""
WITH {_STORED}, {_BUSIEST},
base AS (SELECT * FROM (SELECT * FROM stored_cities ORDER BY window_start DESC, city ASC NULLS LAST LIMIT 300)
         WHERE city = (SELECT city FROM busiest)),
{_TREND_FROM}
"""

TOPIC_ENVELOPES_SQL = """
SELECT topic_partition, topic_offset, timezone('UTC', msg_time) AS msg_time, payload FROM weather_messages
"""

LANDED_OBSERVATIONS_SQL = f"""
WITH {_DECODED}
SELECT city, country, temperature_c, humidity, wind_speed, weather_description FROM obs
"""

ARCHIVED_OBSERVATIONS_SQL = f"""
WITH stamped AS ({STAMPED_OBSERVATIONS_SQL})
SELECT city, country, temperature_c, humidity, wind_speed, weather_description, event_time, year, month, day
FROM stamped
"""

COMPACTED_ARCHIVE_SQL = f"""
WITH rec AS ({ARCHIVE_RECORDS_SQL})
SELECT city, country, temperature_c, humidity, wind_speed, weather_description, event_time, year, month, day
FROM rec
"""
