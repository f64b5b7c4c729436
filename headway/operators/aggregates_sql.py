"""Plain SQL statements of what the position-history aggregates return."""

from __future__ import annotations

ROWS_PER_TIMESTAMP = """
SELECT timestamp, count(*) AS rows FROM vehicle_positions WHERE timestamp IS NOT NULL GROUP BY timestamp"""

SNAPSHOT_SIZE_STATS = """
WITH s AS (SELECT count(*) AS rows FROM vehicle_positions WHERE timestamp IS NOT NULL GROUP BY timestamp)
SELECT count(*) AS n, avg(rows) AS mean, stddev_samp(rows) AS std, min(rows) AS min,
       quantile_cont(rows, 0.25) AS q25, quantile_cont(rows, 0.5) AS q50, quantile_cont(rows, 0.75) AS q75,
       max(rows) AS max
FROM s"""

TIME_COVERAGE = """
SELECT 'timestamp' AS time_column, count(*) AS total_rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       date_diff('second', min(timestamp), max(timestamp)) AS span_seconds
FROM vehicle_positions"""

AUDIT_HOT_HISTORY = """
WITH per_ts AS (SELECT timestamp, count(*) AS rows FROM vehicle_positions GROUP BY timestamp),
s AS (
  SELECT sum(rows) AS total_rows, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
         count(timestamp) AS unique_timestamps,
         avg(rows) FILTER (WHERE timestamp IS NOT NULL) AS mean_rows,
         min(rows) FILTER (WHERE timestamp IS NOT NULL) AS min_rows,
         max(rows) FILTER (WHERE timestamp IS NOT NULL) AS max_rows
  FROM per_ts)
SELECT CASE WHEN total_rows > 0 THEN 'ok' ELSE 'all_empty' END AS status,
       total_rows, first_ts, last_ts, date_diff('second', first_ts, last_ts) AS span_seconds,
       unique_timestamps, mean_rows AS mean_rows_per_timestamp, min_rows AS min_rows_per_timestamp,
       max_rows AS max_rows_per_timestamp
FROM s"""

POSITIONS_PER_WEEK = """
SELECT CAST(isoyear(timestamp) AS INTEGER) AS iso_year, CAST(week(timestamp) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', timestamp) AS DATE) AS week_start,
       CAST(CAST(date_trunc('week', timestamp) AS DATE) + INTERVAL 7 DAY AS DATE) AS week_end, count(*) AS rows
FROM vehicle_positions WHERE timestamp IS NOT NULL GROUP BY ALL"""

# Retention cutoff for as_of = the day after the newest report, weeks = 2.
EXPIRED_WEEKS = """
WITH cutoff AS (
  SELECT CAST(CAST(date_trunc('week', CAST(max(timestamp) AS DATE) + INTERVAL 1 DAY) AS DATE) - INTERVAL 14 DAY AS DATE) AS d
  FROM vehicle_positions)
SELECT DISTINCT CAST(isoyear(timestamp) AS INTEGER) AS iso_year, CAST(week(timestamp) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', timestamp) AS DATE) AS week_start
FROM vehicle_positions WHERE CAST(date_trunc('week', timestamp) AS DATE) < (SELECT d FROM cutoff)"""

REPEATED_POSITION_REPORTS = """
SELECT min(id) AS first_id, count(*) AS copies, vehicle_id, route_id, lat, lon, bearing, speed_mph, timestamp,
       active, trip_id, direction_id, current_stop_sequence, current_status, stop_id, occupancy
FROM vehicle_positions
GROUP BY vehicle_id, route_id, lat, lon, bearing, speed_mph, timestamp, active, trip_id, direction_id,
         current_stop_sequence, current_status, stop_id, occupancy
HAVING count(*) > 1"""

OBSERVED_ROUTE_STOPS = """
WITH g AS (
  SELECT route_id FROM vehicle_positions WHERE stop_id IS NOT NULL
  GROUP BY route_id HAVING count(*) > 5 AND count(DISTINCT vehicle_id) > 1),
d AS (SELECT DISTINCT route_id, stop_id FROM vehicle_positions WHERE stop_id IS NOT NULL)
SELECT g.route_id, list(CAST(d.stop_id AS VARCHAR) ORDER BY d.stop_id) AS stops
FROM g JOIN d ON g.route_id IS NOT DISTINCT FROM d.route_id
GROUP BY g.route_id"""

