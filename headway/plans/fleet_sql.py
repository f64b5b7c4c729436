"""Plain SQL statements of what the fleet, route and stop queries return.

They are written over the raw tables and state results, not plans. The dialect is the
common subset of DuckDB and Spark SQL used by the tests.
"""

from __future__ import annotations

# Cleaned routes: one row per non-NULL route_id, the smallest route_long_name winning.
ROUTES_CTE = """
routes AS (
  SELECT route_id, agency_id, route_short_name, route_long_name, route_desc,
         CASE WHEN regexp_matches(trim(route_type), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(route_type) AS INTEGER) END AS route_type,
         route_url, route_color, route_text_color,
         CASE WHEN regexp_matches(trim(route_sort_order), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(route_sort_order) AS INTEGER) END AS route_sort_order
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY route_id
      ORDER BY route_long_name ASC NULLS LAST, agency_id NULLS LAST, route_short_name NULLS LAST) AS rn
    FROM gtfs_routes WHERE route_id IS NOT NULL)
  WHERE rn = 1)"""

# Cleaned stops: one row per non-NULL stop_id, the smallest name winning.
STOPS_CTE = """
stops AS (
  SELECT stop_id, stop_name AS name, TRY_CAST(trim(stop_lat) AS DOUBLE) AS lat, TRY_CAST(trim(stop_lon) AS DOUBLE) AS lon
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY stop_id ORDER BY stop_name ASC NULLS LAST, TRY_CAST(trim(stop_lat) AS DOUBLE) NULLS LAST,
      TRY_CAST(trim(stop_lon) AS DOUBLE) NULLS LAST) AS rn
    FROM gtfs_stops WHERE stop_id IS NOT NULL)
  WHERE rn = 1)"""

SNAPSHOT_CTE = """
snapshot AS (
  SELECT * FROM vehicle_positions WHERE timestamp = (SELECT max(timestamp) FROM vehicle_positions))"""

ROUTE_TYPE_NAME = """CASE route_type WHEN 0 THEN 'Tram/Light Rail' WHEN 1 THEN 'Subway/Metro' WHEN 2 THEN 'Rail'
  WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry' WHEN 5 THEN 'Cable Car' WHEN 6 THEN 'Gondola' WHEN 7 THEN 'Funicular'
  ELSE 'Unknown' END"""

LATEST_SNAPSHOT = f"WITH {SNAPSHOT_CTE.strip()} SELECT * FROM snapshot"

LATEST_PER_VEHICLE = """
SELECT id, vehicle_id, route_id, lat, lon, bearing, speed_mph, timestamp, active, trip_id, direction_id,
       current_stop_sequence, current_status, stop_id, occupancy
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, id DESC) AS rn
      FROM vehicle_positions) WHERE rn = 1"""

ROUTE_LOOKUP_ALL_KEYS = f"""
WITH {ROUTES_CTE}, {SNAPSHOT_CTE},
keys AS (SELECT route_id AS route_key FROM routes UNION SELECT route_short_name FROM routes WHERE route_short_name IS NOT NULL),
chosen AS (
  SELECT k.route_key,
         COALESCE(max(CASE WHEN r.route_id = k.route_key THEN r.route_id END), min(r.route_id)) AS route_id
  FROM keys k JOIN routes r ON r.route_id = k.route_key OR r.route_short_name = k.route_key
  GROUP BY k.route_key)
SELECT c.route_key, c.route_id, r.route_short_name,
       (SELECT count(DISTINCT v.vehicle_id) FROM snapshot v WHERE v.route_id = c.route_id) AS active_vehicles
FROM chosen c JOIN routes r ON r.route_id = c.route_id"""

MATCH_ROUTES = f"""
WITH {ROUTES_CTE}
SELECT route_id, agency_id, route_short_name, route_long_name, route_type FROM routes
WHERE route_id IN ('14', 'SF:J', '1') OR route_short_name IN ('14', 'SF:J', '1')"""

ROUTE_TYPE_NAMES = f"""
WITH {ROUTES_CTE}
SELECT route_id, route_type, {ROUTE_TYPE_NAME} AS route_type_name FROM routes"""

ALL_STOPS = f"""
WITH {STOPS_CTE}
SELECT stop_id, name, lat, lon FROM stops ORDER BY name ASC NULLS LAST, stop_id"""

SYSTEM_STATS_PER_SNAPSHOT = """
SELECT timestamp, count(DISTINCT vehicle_id) AS total_vehicles, count(DISTINCT route_id) AS total_routes,
       avg(speed_mph) AS avg_speed
FROM vehicle_positions GROUP BY timestamp"""

ROUTE_VEHICLES_PER_SNAPSHOT = f"""
WITH {ROUTES_CTE}
SELECT v.timestamp, r.route_id, count(DISTINCT v.vehicle_id) AS active_vehicles
FROM vehicle_positions v JOIN routes r ON r.route_id = v.route_id
GROUP BY v.timestamp, r.route_id"""

STOP_VEHICLES_PER_SNAPSHOT = f"""
WITH {STOPS_CTE}
SELECT v.timestamp, s.stop_id, count(DISTINCT v.vehicle_id) AS vehicles_approaching
FROM vehicle_positions v JOIN stops s ON CAST(v.stop_id AS VARCHAR) = s.stop_id
GROUP BY v.timestamp, s.stop_id"""

WITH_NEXT_STOP = f"""
WITH {STOPS_CTE}
SELECT v.id, v.stop_id, s.name AS next_stop_name, s.lat AS next_stop_lat, s.lon AS next_stop_lon
FROM vehicle_positions v LEFT JOIN stops s ON CAST(v.stop_id AS VARCHAR) = s.stop_id"""

WITH_ROUTE_BY_SHORT_NAME = f"""
WITH {ROUTES_CTE}
SELECT v.id, v.route_id, r.route_id AS matched_route_id, r.route_short_name, r.route_long_name,
       r.route_color, r.route_type
FROM vehicle_positions v LEFT JOIN routes r ON v.route_id = r.route_short_name AND r.route_short_name <> ''"""

WITH_ROUTE_BY_ID = f"""
WITH {ROUTES_CTE}
SELECT v.id, v.route_id, r.route_short_name, r.route_long_name, r.route_color, r.route_type
FROM vehicle_positions v LEFT JOIN routes r ON v.route_id = r.route_id"""
