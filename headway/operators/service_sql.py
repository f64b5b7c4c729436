"""Plain SQL statements of service reports, over the stored positions and raw schedule tables."""

from __future__ import annotations

BUNCHED_VEHICLES = """
WITH reports AS (
    SELECT vehicle_id, timestamp AS ts, id, stop_id, current_status, nullif(regexp_replace(route_id, '^SF:', ''), '') AS route
    FROM vehicle_positions WHERE stop_id IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER w = 1 OR stop_id <> lag(stop_id) OVER w OR route IS DISTINCT FROM lag(route) OVER w AS begins
    FROM reports WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, id)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY vehicle_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS visit FROM marked
), arrivals AS (
    SELECT DISTINCT route, stop_id, vehicle_id, reached_at FROM (
        SELECT route, stop_id, vehicle_id, visit, coalesce(min(ts) FILTER (current_status = 1), max(ts)) AS reached_at
        FROM numbered GROUP BY ALL
    ) WHERE route IS NOT NULL
)
SELECT a.route, a.stop_id, a.vehicle_id AS first_vehicle_id, b.vehicle_id AS second_vehicle_id,
       a.reached_at AS first_at, b.reached_at AS second_at, epoch(b.reached_at - a.reached_at)::DOUBLE AS gap_seconds
FROM arrivals a JOIN arrivals b ON a.route = b.route AND a.stop_id = b.stop_id AND a.vehicle_id <> b.vehicle_id
WHERE b.reached_at - a.reached_at BETWEEN INTERVAL 0 SECOND AND INTERVAL 60 SECOND
  AND (a.reached_at < b.reached_at OR a.vehicle_id < b.vehicle_id)
"""

TRIP_COMPLETION = """
WITH trips AS (
    SELECT trip_id, count(DISTINCT stop_id) AS scheduled_stops,
           min(CASE WHEN regexp_full_match(trim(arrival_time), '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
               THEN split_part(trim(arrival_time), ':', 1)::INT * 3600 + split_part(trim(arrival_time), ':', 2)::INT * 60
                    + split_part(trim(arrival_time), ':', 3)::INT END) AS starts
    FROM gtfs_stop_times GROUP BY trip_id HAVING count(stop_id) > 0
), reports AS (
    SELECT t.trip_id, scheduled_stops, vehicle_id, p.timestamp AS ts, current_status, stop_id::VARCHAR AS stop,
           coalesce((SELECT min_by(day, (abs(epoch_us(p.timestamp - (day + to_seconds(starts)))), day))
                     FROM (SELECT unnest([date_trunc('day', p.timestamp)::TIMESTAMP - to_days(n) for n in range(-1, 6)]) AS day)),
                    date_trunc('day', p.timestamp)::TIMESTAMP)::DATE AS service_date
    FROM vehicle_positions p JOIN trips t ON t.trip_id = 'SF:' || p.trip_id
), named AS (
    SELECT * FROM reports r WHERE EXISTS (FROM gtfs_stop_times s WHERE s.trip_id = r.trip_id AND s.stop_id = r.stop)
), spans AS (
    SELECT trip_id, service_date, vehicle_id, stop, min(ts) AS first, max(ts) AS last, bool_or(coalesce(current_status = 1, false)) AS stopped
    FROM named GROUP BY ALL
), seen AS (
    SELECT DISTINCT trip_id, service_date, stop FROM spans a
    WHERE stopped OR EXISTS (FROM spans b WHERE b.trip_id = a.trip_id AND b.service_date = a.service_date
                             AND b.vehicle_id = a.vehicle_id AND b.stop <> a.stop AND b.last > a.first)
)
SELECT r.trip_id, r.service_date, any_value(scheduled_stops) AS scheduled_stops, count(DISTINCT s.stop) AS seen_stops,
       count(DISTINCT s.stop) / any_value(scheduled_stops) AS share
FROM (SELECT DISTINCT trip_id, service_date, scheduled_stops FROM reports) r
LEFT JOIN seen s ON s.trip_id = r.trip_id AND s.service_date = r.service_date
GROUP BY r.trip_id, r.service_date
"""

ARRIVAL_BOARD = """
WITH newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, id DESC) AS n FROM vehicle_positions)
    WHERE n = 1 AND timestamp >= (SELECT max(timestamp) FROM vehicle_positions) - INTERVAL 300 SECOND
), calls AS (
    SELECT DISTINCT trip_id, stop_id, TRY_CAST(trim(stop_sequence) AS INT) AS stop_sequence,
           split_part(trim(arrival_time), ':', 1)::INT * 3600 + split_part(trim(arrival_time), ':', 2)::INT * 60
               + split_part(trim(arrival_time), ':', 3)::INT AS due
    FROM gtfs_stop_times
    WHERE stop_id IS NOT NULL AND regexp_full_match(trim(arrival_time), '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
      AND regexp_full_match(trim(stop_sequence), '[0-9]+')
), next_calls AS (
    SELECT vehicle_id, min((c.stop_sequence, c.due)) AS next
    FROM newest p JOIN calls c ON c.trip_id = 'SF:' || p.trip_id AND c.stop_id = p.stop_id::VARCHAR GROUP BY vehicle_id
)
SELECT c.stop_id, p.timestamp + to_seconds(c.due - next[2]) AS arrives_at, vehicle_id, p.route_id, p.trip_id, c.stop_sequence
FROM newest p JOIN next_calls USING (vehicle_id) JOIN calls c ON c.trip_id = 'SF:' || p.trip_id AND c.stop_sequence >= next[1]
"""
