"""Plain SQL statements of what the schedule loaders return, over the raw text tables."""

from __future__ import annotations

from headway.plans.fleet_sql import ROUTES_CTE, STOPS_CTE


def _int(col: str) -> str:
    return f"CASE WHEN regexp_matches(trim({col}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({col}) AS INTEGER) END"


LOAD_ROUTES = f"""
WITH {ROUTES_CTE}
SELECT route_id, agency_id, route_short_name, route_long_name, route_desc, route_type, route_url,
       route_color, route_text_color, route_sort_order, CAST(NULL AS VARCHAR[]) AS stops
FROM routes"""

LOAD_STOPS = f"""
WITH {STOPS_CTE},
seen AS (SELECT DISTINCT CAST(stop_id AS VARCHAR) AS stop_id FROM vehicle_positions WHERE stop_id IS NOT NULL)
SELECT stop_id, name, lat, lon FROM stops
WHERE stop_id IN (SELECT stop_id FROM seen) OR NOT EXISTS (SELECT 1 FROM seen)"""

LOAD_TRIPS = f"""
SELECT trip_id, route_id, shape_id, direction_id FROM (
  SELECT trip_id, route_id, shape_id, {_int('direction_id')} AS direction_id,
         row_number() OVER (PARTITION BY trip_id ORDER BY route_id ASC NULLS LAST, shape_id NULLS LAST,
                            {_int('direction_id')} NULLS LAST) AS rn
  FROM gtfs_trips WHERE trip_id LIKE 'SF%')
WHERE rn = 1"""

LOAD_STOP_TIMES = f"""
SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time FROM (
  SELECT trip_id, stop_id, {_int('stop_sequence')} AS stop_sequence, arrival_time, departure_time,
         row_number() OVER (PARTITION BY trip_id, {_int('stop_sequence')}
                            ORDER BY stop_id ASC NULLS LAST, arrival_time NULLS LAST, departure_time NULLS LAST) AS rn
  FROM gtfs_stop_times WHERE trip_id LIKE 'SF%' AND {_int('stop_sequence')} IS NOT NULL)
WHERE rn = 1"""

BUILD_SHAPES = f"""
WITH lines AS (
  SELECT DISTINCT shape_id, shape_pt_lat, shape_pt_lon, shape_pt_sequence, shape_dist_traveled
  FROM gtfs_shapes WHERE shape_id LIKE 'SF%'),
pts AS (
  SELECT shape_id, {_int('shape_pt_sequence')} AS seq, TRY_CAST(trim(shape_pt_lon) AS DOUBLE) AS lon,
         TRY_CAST(trim(shape_pt_lat) AS DOUBLE) AS lat, TRY_CAST(trim(shape_dist_traveled) AS DOUBLE) AS dist
  FROM lines)
SELECT shape_id,
       'LINESTRING(' || string_agg(CAST(lon AS VARCHAR) || ' ' || CAST(lat AS VARCHAR), ', ' ORDER BY seq, lon, lat) || ')' AS route_line,
       list({{'lon': lon, 'lat': lat}} ORDER BY seq, lon, lat) AS points,
       max(dist) AS total_distance,
       CAST(count(*) AS INTEGER) AS n_points
FROM pts WHERE seq IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
GROUP BY shape_id HAVING count(*) >= 2"""
