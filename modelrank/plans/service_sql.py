"""Reference SQL (DuckDB dialect) for the reports for riders and planners, over a view ``ping_lines``."""

from modelrank.plans.log_sql import CLEAN_PINGS_CTE, SEGMENT_TIMES_FROM_LOG_SQL

BUS_HEADWAYS_SQL = CLEAN_PINGS_CTE + """
, passing AS (
  SELECT t // 86400 AS day, f[8] AS route_id, f[11] AS next_stop_id, direction, max(t) AS t
  FROM clean GROUP BY t // 86400, bus_id, direction, f[8], f[9], f[11]
), headway AS (
  SELECT *, t - lag(t) OVER (PARTITION BY day, route_id, next_stop_id, direction ORDER BY t) AS gap FROM passing)
SELECT route_id, next_stop_id, direction, CAST(t % 86400 // 3600 AS INTEGER) AS hour, count(*) AS n_headways,
       avg(gap) AS mean_headway_s, sum(gap * gap) / nullif(2 * sum(gap), 0) AS mean_wait_s
FROM headway WHERE gap IS NOT NULL GROUP BY ALL
"""

_VISITS, _SEGMENTS = SEGMENT_TIMES_FROM_LOG_SQL.split("\nSELECT bus_id, route_id, direction, next_stop_id AS from_stop_id", 1)

ARRIVAL_BOARD_SQL = _VISITS.replace("WITH ", "WITH RECURSIVE ", 1) + """
, segment AS (
  SELECT bus_id, route_id, direction, next_stop_id AS from_stop_id""" + _SEGMENTS + """
), leg AS (
  SELECT route_id, direction, from_stop_id, to_stop_id, median(travel_time_s) AS usual_s FROM segment GROUP BY route_id, direction, from_stop_id, to_stop_id
  QUALIFY row_number() OVER (PARTITION BY route_id, direction, from_stop_id ORDER BY count(*) DESC, to_stop_id) = 1
), ahead AS (
  SELECT bus_id, route_id, direction, last_t, 0 AS stops_ahead, next_stop_id AS stop_id, 0.0::DOUBLE AS eta_s, [next_stop_id] AS passed FROM visit
  QUALIFY row_number() OVER (PARTITION BY bus_id ORDER BY first_t DESC, last_t DESC, next_stop_id DESC, route_id DESC, direction DESC) = 1
  UNION ALL
  SELECT a.bus_id, a.route_id, a.direction, a.last_t, a.stops_ahead + 1, l.to_stop_id, a.eta_s + l.usual_s, list_append(a.passed, l.to_stop_id)
  FROM ahead a JOIN leg l ON l.route_id = a.route_id AND l.direction = a.direction AND l.from_stop_id = a.stop_id
  WHERE NOT list_contains(a.passed, l.to_stop_id))
SELECT bus_id, route_id, direction, to_timestamp(last_t) AS last_seen, stops_ahead, stop_id, eta_s FROM ahead WHERE stops_ahead > 0
"""
