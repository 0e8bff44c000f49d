"""Reference SQL (DuckDB dialect) for the profiling jobs, over views named after the
tables.  Statements that repeat per column are generated from the column lists.

NaN is tested through the value's text: DuckDB's ``isnan`` misses NaN values whose
sign bit is set, which occur in the data.
"""

from modelrank.plans.profile import SEGMENT_BOX_COLUMNS, TRAFFIC_COLUMNS

SEGMENT_COLUMNS = ["segment_id", "bus_id", "route_id", "from_stop_id", "to_stop_id", "direction",
                   "depart_time", "weekday", "hour", "distance_m", "n_stops", "dwell_s", "passengers",
                   "travel_time_s"]
SEGMENT_NUMERIC = ["segment_id", "bus_id", "direction", "weekday", "hour", "distance_m", "n_stops",
                   "dwell_s", "passengers", "travel_time_s"]
SEGMENT_DOUBLES = {"distance_m", "dwell_s", "travel_time_s"}
COLLIDER_COLUMNS = ["event_id", "label", "lepton_pt", "lepton_eta", "lepton_phi", "met", "met_phi",
                    "jet1_pt", "jet1_eta", "jet1_phi", "jet1_btag", "jet2_pt", "jet2_eta", "jet2_phi",
                    "jet2_btag", "m_jj", "m_jjj", "m_lv", "m_jlv", "m_bb", "m_wbb", "m_wwbb"]


def _q(c: str) -> str:
    return f'"{c}"'


def _present(c: str, floating: bool = True) -> str:
    return f"({_q(c)} IS NOT NULL AND NOT (CAST({_q(c)} AS VARCHAR) ILIKE '%nan%'))" if floating else f"{_q(c)} IS NOT NULL"


_COLLIDER_COMPLETE = " AND ".join(_present(c, c not in ("event_id", "label")) for c in COLLIDER_COLUMNS)

PREVIEW_ROWS_SQL = ("SELECT * FROM segment_trips ORDER BY "
                    + ", ".join(f"{_q(c)} ASC NULLS FIRST" for c in SEGMENT_COLUMNS) + " LIMIT 20")

COMPLETE_ROWS_SQL = f"SELECT * FROM collider_events WHERE {_COLLIDER_COMPLETE}"

DATASET_SHAPE_SQL = (f"SELECT count(*) AS n_rows, CAST(20 AS INTEGER) AS n_features "
                     f"FROM collider_events WHERE {_COLLIDER_COMPLETE}")

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(DISTINCT {_q(c)}) AS n_distinct FROM segment_trips" for c in SEGMENT_COLUMNS)

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM (SELECT CASE WHEN {_present(c, c in SEGMENT_DOUBLES)} THEN CAST({_q(c)} AS DOUBLE) END AS v FROM segment_trips)"""
    for c in SEGMENT_NUMERIC)

CLASS_BALANCE_SQL = "SELECT species, count(*) AS n FROM flower_specimens GROUP BY species"

_TRAFFIC_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({_q(c)} AS DOUBLE) AS v FROM traffic_runs WHERE {_present(c)}"
    for c in TRAFFIC_COLUMNS)

_TRAFFIC_EDGES = f"""
_long AS ({_TRAFFIC_LONG}),
_range AS (SELECT feature, min(v) AS mn, max(v) AS mx FROM _long GROUP BY feature),
_edges AS (
  SELECT feature, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
                  CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM _range)"""

HISTOGRAM_SQL = f"""
WITH {_TRAFFIC_EDGES},
_binned AS (
  SELECT l.feature, least(greatest(CAST(floor((v - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 1), 10) AS bin
  FROM _long l JOIN _edges e USING (feature)),
_counts AS (SELECT feature, bin, count(*) AS n FROM _binned GROUP BY ALL),
_grid AS (SELECT feature, CAST(b AS INTEGER) AS bin, lo, hi FROM _edges, range(1, 11) t(b))
SELECT g.feature, g.bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 10 AS lo,
       CASE WHEN g.bin = 10 THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / 10 END AS hi,
       coalesce(c.n, 0) AS n
FROM _grid g LEFT JOIN _counts c USING (feature, bin)
"""

DENSITY_SQL = f"""
WITH _long AS ({_TRAFFIC_LONG}),
_stats AS (
  SELECT feature, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS mn, max(v) AS mx
  FROM _long GROUP BY feature HAVING count(*) >= 2 AND min(v) < max(v)),
_grid AS (
  SELECT feature, CAST(p AS INTEGER) AS point, mn - (mx - mn) / 2 + p * (2 * (mx - mn) / 999) AS x, n, h
  FROM _stats, range(1000) t(p))
SELECT g.feature, g.point, g.x,
       sum(exp(-((g.x - l.v) / g.h) * ((g.x - l.v) / g.h) / 2)) / (any_value(g.n) * any_value(g.h) * sqrt(2 * pi())) AS density
FROM _grid g JOIN _long l USING (feature)
GROUP BY g.feature, g.point, g.x
"""


def _corr_pair(x: str, y: str) -> str:
    both = f"{_present(x)} AND {_present(y)}"
    r = "1.0" if x == y else f"greatest(-1.0, least(1.0, corr({_q(x)}, {_q(y)}) FILTER (WHERE {both})))"
    return (f"SELECT '{x}' AS feature_x, '{y}' AS feature_y, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND var_samp(CAST({_q(x)} AS DOUBLE)) FILTER (WHERE {both}) > 0 "
            f"AND var_samp(CAST({_q(y)} AS DOUBLE)) FILTER (WHERE {both}) > 0 THEN {r} END AS r FROM traffic_runs")


CORRELATION_SQL = " UNION ALL ".join(_corr_pair(x, y) for x in TRAFFIC_COLUMNS for y in TRAFFIC_COLUMNS)

_BIN_COLUMNS = ", ".join(
    f"""CASE WHEN {_present(c)} THEN least(greatest(CAST(floor((CAST({_q(c)} AS DOUBLE) - e{i}.lo) / ((e{i}.hi - e{i}.lo) / 10)) AS INTEGER) + 1, 1), 10) END AS b{i}"""
    for i, c in enumerate(TRAFFIC_COLUMNS))
_BIN_JOINS = " ".join(f"CROSS JOIN (SELECT lo, hi FROM _edges WHERE feature = '{c}') e{i}"
                      for i, c in enumerate(TRAFFIC_COLUMNS))
_PAIRS = " UNION ALL ".join(
    f"SELECT '{TRAFFIC_COLUMNS[i]}' AS feature_x, '{TRAFFIC_COLUMNS[j]}' AS feature_y, b{i} AS bin_x, b{j} AS bin_y "
    f"FROM _rows WHERE b{i} IS NOT NULL AND b{j} IS NOT NULL"
    for i in range(len(TRAFFIC_COLUMNS)) for j in range(i + 1, len(TRAFFIC_COLUMNS)))

PAIR_GRID_SQL = f"""
WITH {_TRAFFIC_EDGES},
_rows AS (SELECT {_BIN_COLUMNS} FROM traffic_runs {_BIN_JOINS})
SELECT feature_x, feature_y, bin_x, bin_y, count(*) AS n FROM ({_PAIRS}) GROUP BY ALL
"""


def _box(c: str) -> str:
    v = f"CASE WHEN {_present(c, c in SEGMENT_DOUBLES)} THEN CAST({_q(c)} AS DOUBLE) END"
    return f"""SELECT '{c}' AS feature, q1, med AS median, q3,
  (SELECT min(v) FROM _v{c} WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  (SELECT max(v) FROM _v{c} WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  (SELECT count(*) FROM _v{c} WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3
      FROM (SELECT {v} AS v FROM segment_trips))"""


BOX_STATS_SQL = ("WITH " + ", ".join(
    f"_v{c} AS (SELECT v FROM (SELECT CASE WHEN {_present(c, c in SEGMENT_DOUBLES)} THEN CAST({_q(c)} AS DOUBLE) END AS v "
    f"FROM segment_trips) WHERE v IS NOT NULL)" for c in SEGMENT_BOX_COLUMNS)
    + " " + " UNION ALL ".join(_box(c) for c in SEGMENT_BOX_COLUMNS))

SEGMENT_TRAVEL_TIME_BY_HOUR_SQL = """
SELECT route_id, hour, count(*) AS n, avg(travel_time_s) AS mean_travel_time_s,
       quantile_cont(travel_time_s, 0.5) AS median_travel_time_s,
       avg(distance_m) FILTER (WHERE distance_m IS NOT NULL AND NOT (CAST(distance_m AS VARCHAR) ILIKE '%nan%')) AS mean_distance_m
FROM segment_trips
WHERE travel_time_s IS NOT NULL AND NOT (CAST(travel_time_s AS VARCHAR) ILIKE '%nan%')
GROUP BY route_id, hour
"""

CSV_EXPORT_RELOAD_SQL = "SELECT * FROM segment_trips"
