"""Reference SQL (DuckDB dialect) for the position-log jobs, over a view ``ping_lines``.

These state the log jobs' results independently of the Spark plans and are used by
the tests to check them.  ``CLEAN_PINGS_CTE`` defines the clean pings once: well
formed, not a header, parseable time/bus/direction, each distinct text once with its
least line id.
"""

CLEAN_PINGS_CTE = r"""
WITH _split AS (
  SELECT line_id, src_file, line, string_split(line, chr(9)) AS f FROM ping_lines
), _parsed AS (
  SELECT line_id, src_file, line, f,
    CASE WHEN regexp_full_match(f[3], '[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+')
         THEN CAST(epoch(try_strptime(f[3], '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS t,
    CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS bus_id,
    CASE WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS direction
  FROM _split
), _wellformed AS (
  SELECT * FROM _parsed WHERE len(f) = 11 AND f[1] <> 'latitude'
), clean AS (
  SELECT min(line_id) AS line_id, line, any_value(f) AS f, any_value(t) AS t,
         any_value(bus_id) AS bus_id, any_value(direction) AS direction
  FROM _wellformed
  WHERE t IS NOT NULL AND bus_id IS NOT NULL AND direction IS NOT NULL
  GROUP BY line
)
"""

SESSIONS_CTE = CLEAN_PINGS_CTE + r"""
, _keyed AS (
  SELECT line_id, f[4] AS kb, f[8] AS route_id, f[11] AS next_stop_id, f[6] AS kd,
         bus_id, direction, t FROM clean
), _gaps AS (
  SELECT *, count(*) OVER (PARTITION BY kb, route_id, next_stop_id, kd) AS n_key,
         CASE WHEN t - lag(t) OVER (PARTITION BY kb, route_id, next_stop_id, kd ORDER BY t) > 120
              THEN 1 ELSE 0 END AS opens
  FROM _keyed
), labelled AS (
  SELECT *, 1 + sum(opens) OVER (PARTITION BY kb, route_id, next_stop_id, kd ORDER BY t) AS session_no
  FROM _gaps WHERE n_key > 1
), visits AS (
  SELECT any_value(bus_id) AS bus_id, route_id, next_stop_id, any_value(direction) AS direction,
         CAST(floor((CAST(floor(median(t)) AS BIGINT) % 86400) / 1800) / 2 AS DOUBLE) AS half_hour_bucket,
         max(t) - min(t) AS duration_s
  FROM labelled GROUP BY kb, route_id, next_stop_id, kd, session_no
)
"""

STOP_VISITS_SQL = SESSIONS_CTE + """
SELECT bus_id, route_id, next_stop_id, direction, half_hour_bucket, duration_s FROM visits
"""

CLEAN_PING_LINES_SQL = r"""
SELECT DISTINCT line FROM ping_lines
WHERE len(string_split(line, chr(9))) = 11 AND string_split(line, chr(9))[1] <> 'latitude'
"""

PING_EPOCH_SECONDS_SQL = CLEAN_PINGS_CTE + """
SELECT line_id, f[3] AS time_text, t AS epoch_s FROM _wellformed
"""

PING_TYPED_SCAN_SQL = CLEAN_PINGS_CTE + r"""
SELECT line_id,
  TRY_CAST(f[1] AS DOUBLE) AS latitude,
  TRY_CAST(f[2] AS DOUBLE) AS longitude,
  to_timestamp(t) AS time_received,
  bus_id AS vehicle_id,
  TRY_CAST(f[5] AS DOUBLE) AS distance_along_trip,
  direction,
  f[7] AS phase, f[8] AS route_id, f[9] AS trip_id,
  TRY_CAST(f[10] AS DOUBLE) AS next_stop_distance,
  f[11] AS next_stop_id
FROM _wellformed
"""

STRIP_QUOTES_SQL = CLEAN_PINGS_CTE + """
SELECT line_id, replace(f[8], '"', '') AS route_id, replace(f[11], '"', '') AS next_stop_id FROM _wellformed
"""

PING_SESSIONS_SQL = SESSIONS_CTE + """
SELECT line_id, bus_id, route_id, next_stop_id, direction, t AS epoch_s,
       CAST(session_no AS INTEGER) AS session_no
FROM labelled
"""

PING_TIME_BUCKETS_SQL = CLEAN_PINGS_CTE + """
SELECT line_id, t AS epoch_s,
       CAST((t % 86400) // 3600 AS INTEGER) AS hour_of_day,
       CAST(isodow(to_timestamp(t) AT TIME ZONE 'UTC') - 1 AS INTEGER) AS weekday,
       CAST(floor(t / 3600) AS BIGINT) AS hour_bucket,
       CAST(floor((t % 86400) / 1800) / 2 AS DOUBLE) AS half_hour_bucket
FROM clean
"""

PINGS_FOR_ROUTE_SQL = CLEAN_PINGS_CTE + """
SELECT line_id, bus_id, to_timestamp(t) AS time_received, f[11] AS next_stop_id, direction
FROM clean WHERE f[8] = 'NVT Metro_SBS7'
"""

PING_REJECTS_SQL = CLEAN_PINGS_CTE + """
, _reasons AS (
  SELECT line_id, src_file, line,
    CASE WHEN len(f) <> 11 THEN 'field_count'
         WHEN f[1] = 'latitude' THEN 'header'
         WHEN t IS NULL THEN 'bad_time'
         WHEN bus_id IS NULL THEN 'bad_bus'
         WHEN direction IS NULL THEN 'bad_direction' END AS reason
  FROM _parsed
)
SELECT min(line_id) AS line_id, arg_min(src_file, line_id) AS src_file, any_value(reason) AS reason
FROM _reasons WHERE reason IS NOT NULL GROUP BY line
"""

PING_QUALITY_SUMMARY_SQL = CLEAN_PINGS_CTE + """
, _fate AS (
  SELECT src_file,
    line_id <> min(line_id) OVER (PARTITION BY line) AS is_repeat,
    CASE WHEN len(f) <> 11 THEN 'corrupt'
         WHEN f[1] = 'latitude' THEN 'header'
         WHEN t IS NULL OR bus_id IS NULL OR direction IS NULL THEN 'unparseable'
         ELSE 'clean' END AS fate,
    CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE)
      < TRY_CAST(regexp_extract(src_file, 'avl/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS early
  FROM _parsed
)
SELECT src_file, count(*) AS n_lines,
  count(*) FILTER (WHERE is_repeat) AS n_repeat,
  count(*) FILTER (WHERE NOT is_repeat AND fate = 'corrupt') AS n_corrupt,
  count(*) FILTER (WHERE NOT is_repeat AND fate = 'header') AS n_header,
  count(*) FILTER (WHERE NOT is_repeat AND fate = 'unparseable') AS n_unparseable,
  count(*) FILTER (WHERE NOT is_repeat AND fate = 'clean') AS n_clean,
  count(*) FILTER (WHERE NOT is_repeat AND fate = 'clean' AND early) AS n_late
FROM _fate GROUP BY src_file
"""

PING_FEATURES_SQL = CLEAN_PINGS_CTE + """
SELECT CAST((t % 86400) // 3600 AS INTEGER) AS hour,
       CAST(isodow(to_timestamp(t) AT TIME ZONE 'UTC') - 1 AS INTEGER) AS weekday,
       bus_id, direction, f[11] AS next_stop_id, f[8] AS route_id
FROM clean
"""

HOURLY_PING_COUNTS_SQL = CLEAN_PINGS_CTE + """
SELECT f[8] AS route_id, CAST(floor(t / 3600) AS BIGINT) AS hour_bucket,
       count(*) AS n_pings, count(DISTINCT f[4]) AS n_buses
FROM clean GROUP BY 1, 2
"""

BUS_DAILY_ACTIVITY_SQL = CLEAN_PINGS_CTE + """
SELECT bus_id, CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE) AS service_date,
       count(*) AS n_pings, count(DISTINCT f[8]) AS n_routes,
       to_timestamp(min(t)) AS first_seen, to_timestamp(max(t)) AS last_seen
FROM clean GROUP BY 1, 2
"""

VISIT_DURATION_PROFILE_SQL = SESSIONS_CTE + """
SELECT route_id, next_stop_id, direction, half_hour_bucket, count(*) AS n_visits,
       avg(duration_s) AS mean_duration_s,
       quantile_cont(duration_s, 0.5) AS median_duration_s,
       max(duration_s) AS max_duration_s
FROM visits GROUP BY 1, 2, 3, 4
"""

INDEXED_VISITS_SQL = SESSIONS_CTE + """
, _route_codes AS (
  SELECT route_id, CAST(row_number() OVER (ORDER BY count(*) DESC, route_id) - 1 AS DOUBLE) AS code
  FROM visits GROUP BY route_id
), _stop_codes AS (
  SELECT next_stop_id, CAST(row_number() OVER (ORDER BY count(*) DESC, next_stop_id) - 1 AS DOUBLE) AS code
  FROM visits GROUP BY next_stop_id
)
SELECT v.bus_id, v.direction, v.half_hour_bucket, v.duration_s,
       r.code AS route_id_index, s.code AS next_stop_id_index
FROM visits v JOIN _route_codes r USING (route_id) JOIN _stop_codes s USING (next_stop_id)
"""

VISITS_TEXT_EXPORT_SQL = SESSIONS_CTE + """
SELECT concat_ws(',', coalesce(CAST(bus_id AS VARCHAR), ''), coalesce(route_id, ''),
                 coalesce(next_stop_id, ''), coalesce(CAST(direction AS VARCHAR), ''),
                 coalesce(printf('%.1f', half_hour_bucket), ''),
                 coalesce(CAST(duration_s AS VARCHAR), '')) AS line
FROM visits
"""

SEGMENT_TIMES_FROM_LOG_SQL = SESSIONS_CTE + """
, visit AS (
  SELECT bus_id, route_id, next_stop_id, direction, min(t) AS first_t, max(t) AS last_t
  FROM labelled GROUP BY bus_id, route_id, next_stop_id, direction, session_no),
pairs AS (
  SELECT *, lead(struct_pack(r := route_id, d := direction, s := next_stop_id, a := first_t, b := last_t)) OVER (
    PARTITION BY bus_id ORDER BY first_t, last_t, next_stop_id, route_id, direction) AS n FROM visit)
SELECT bus_id, route_id, direction, next_stop_id AS from_stop_id, n.s AS to_stop_id, to_timestamp(last_t) AS depart_time,
       CAST(isodow(to_timestamp(last_t) AT TIME ZONE 'UTC') - 1 AS INTEGER) AS weekday,
       CAST((last_t % 86400) // 3600 AS INTEGER) AS hour, n.b - last_t AS travel_time_s
FROM pairs WHERE n.r = route_id AND n.d = direction AND n.s <> next_stop_id AND n.a - last_t BETWEEN 0 AND 120
"""
