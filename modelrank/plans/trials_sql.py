"""Reference SQL of the jobs in ``trials``."""

#: Week, number of earlier and own rows, and R-squared of the route's mean time at that hour.
WEEKLY_BASELINE_SQL = """
WITH usable AS (
    SELECT date_trunc('week', depart_time)::DATE AS week_start, route_id, hour, travel_time_s AS y
    FROM segment_trips
    WHERE direction IS NOT NULL AND weekday IS NOT NULL AND hour IS NOT NULL AND n_stops IS NOT NULL AND passengers IS NOT NULL
      AND distance_m IS NOT NULL AND distance_m::VARCHAR NOT LIKE '%nan' AND dwell_s IS NOT NULL AND dwell_s::VARCHAR NOT LIKE '%nan'
      AND travel_time_s > 0 AND travel_time_s < 86400
), guessed AS (
    SELECT t.week_start, t.y, coalesce(
        (SELECT avg(p.y) FROM usable p WHERE p.week_start < t.week_start AND p.hour = t.hour AND p.route_id IS NOT DISTINCT FROM t.route_id),
        (SELECT avg(p.y) FROM usable p WHERE p.week_start < t.week_start)) AS guess
    FROM usable t
)
SELECT week_start, (SELECT count(*) FROM usable p WHERE p.week_start < g.week_start) AS n_train, count(*) AS n_test,
       1 - sum((y - guess) ^ 2) / nullif(var_pop(y) * count(*), 0) AS baseline_score
FROM guessed g WHERE guess IS NOT NULL GROUP BY week_start
"""
