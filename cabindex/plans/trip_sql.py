"""DuckDB statements that restate the trip-line rules, used to check the Spark jobs.

Each constant is a complete statement over the stored tables registered as
views under their table names. They are independent restatements of the
rules in ``cabindex.sources.trip_lines``, not used by any job.
"""

# Every trip_file_lines row with its line text (trailing carriage return
# removed), its reject reason (null for a trip) and the typed trip columns.
CLASSIFIED_LINES_SQL = r"""
WITH l AS (
  SELECT source_file, line_no, landed_at,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM trip_file_lines
), h AS (
  SELECT source_file, line AS header FROM l WHERE line_no = 1
), f AS (
  SELECT l.*, h.header, string_split(l.line, ',') AS f FROM l LEFT JOIN h USING (source_file)
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS p_ts,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS d_ts
  FROM f
), c AS (
  SELECT *, CASE
    WHEN line = '' THEN 'blank'
    WHEN line_no = 1 OR line = header THEN 'header'
    WHEN len(f) <> 17 THEN 'field_count'
    WHEN p_ts IS NULL OR d_ts IS NULL THEN 'bad_timestamp'
    WHEN NOT (regexp_full_match(f[8], '[0-9]+') AND regexp_full_match(f[9], '[0-9]+'))
      OR TRY_CAST(f[8] AS INTEGER) IS NULL OR TRY_CAST(f[9] AS INTEGER) IS NULL THEN 'bad_zone'
    WHEN NOT regexp_full_match(f[17], '-?[0-9]+(\.[0-9]{1,2})?')
      OR TRY_CAST(f[17] AS DECIMAL(12, 2)) IS NULL THEN 'bad_amount'
  END AS reason
  FROM p
)
SELECT source_file, line_no, landed_at, line, reason,
       CASE WHEN reason IS NULL THEN p_ts END AS pickup_ts,
       CASE WHEN reason IS NULL THEN d_ts END AS dropoff_ts,
       CASE WHEN reason IS NULL THEN CAST(f[8] AS INTEGER) END AS pickup_id,
       CASE WHEN reason IS NULL THEN CAST(f[9] AS INTEGER) END AS dropoff_id,
       CASE WHEN reason IS NULL THEN CAST(f[17] AS DECIMAL(12, 2)) END AS total_amount,
       CASE WHEN reason IS NULL THEN f[2] END AS pickup_text,
       CASE WHEN reason IS NULL THEN f[3] END AS dropoff_text
FROM c
"""

# Accepted trips with the index key and truncated minutes.
TRIP_FEATURES_SQL = f"""
SELECT source_file, line_no, lower(dayname(pickup_ts)) AS weekday, CAST(hour(pickup_ts) AS INTEGER) AS hour,
       pickup_id, dropoff_id,
       CAST(date_diff('second', pickup_ts, dropoff_ts) // 60 AS INTEGER) AS minutes,
       total_amount, pickup_ts, dropoff_ts, pickup_text, dropoff_text, landed_at, line
FROM ({CLASSIFIED_LINES_SQL}) c
WHERE reason IS NULL
"""


def route_index_sql(features_sql: str = TRIP_FEATURES_SQL) -> str:
    """Index statement over any statement yielding weekday, hour, zones, minutes and total_amount."""
    return f"""
SELECT weekday, hour, pickup_id, dropoff_id,
       CAST(sum(minutes) AS DOUBLE) / count(*) AS average_duration,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS average_amount
FROM ({features_sql}) t
GROUP BY weekday, hour, pickup_id, dropoff_id
"""


# The route index over accepted trip lines.
ROUTE_INDEX_SQL = route_index_sql()
