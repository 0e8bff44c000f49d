"""Reference SQL (DuckDB dialect) for the feature and scoring jobs.

NaN is tested through the value's text: DuckDB's ``isnan`` misses NaN values whose
sign bit is set, which occur in the data.
"""

from modelrank.plans.prep import COLLIDER_FEATURES

# Hash bucket of a key: first 8 hex digits of md5('7:' || key) as an unsigned number, mod 100.
_BUCKET = "CAST(('0x' || substr(md5('7:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) % 100"

FREQUENCY_INDEX_SQL = """
SELECT route_id AS value, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, route_id) - 1 AS DOUBLE) AS code
FROM segment_trips WHERE route_id IS NOT NULL GROUP BY route_id
"""

LABEL_INDEX_SQL = """
WITH codes AS (
  SELECT species, CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS DOUBLE) AS species_index
  FROM flower_specimens WHERE species IS NOT NULL GROUP BY species)
SELECT f.specimen_id, f.species, c.species_index FROM flower_specimens f JOIN codes c USING (species)
"""


def _code(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE CAST(dense_rank() OVER (PARTITION BY {c} IS NULL ORDER BY {c}) - 1 "
            f"AS DOUBLE) END AS {c}")


ENCODE_CATEGORICALS_SQL = f"""
SELECT segment_id, bus_id, {_code('route_id')}, {_code('from_stop_id')}, {_code('to_stop_id')}, direction,
       {_code('depart_time')}, weekday, hour, distance_m, n_stops, dwell_s, passengers, travel_time_s
FROM segment_trips
"""

_FINITE = " AND ".join(
    [f"{c} IS NOT NULL AND NOT (CAST({c} AS VARCHAR) ILIKE '%nan%') AND NOT isinf({c})" for c in COLLIDER_FEATURES]
    + ["event_id IS NOT NULL", "label IS NOT NULL"])

_NORM = "sqrt(" + " + ".join(f"{c} * {c}" for c in COLLIDER_FEATURES) + ")"

L2_NORMALIZED_FEATURES_SQL = f"""
SELECT event_id, [{", ".join(f"CASE WHEN nrm = 0 THEN 0.0 ELSE {c} / nrm END" for c in COLLIDER_FEATURES)}] AS normalized
FROM (SELECT *, {_NORM} AS nrm FROM collider_events WHERE {_FINITE})
"""

_F_LONG = " UNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS feature, label, CAST({c} AS DOUBLE) AS v FROM _ok" for i, c in enumerate(COLLIDER_FEATURES))

SELECT_FEATURES_SQL = f"""
WITH _ok AS (SELECT * FROM collider_events WHERE {_FINITE}),
_long AS ({_F_LONG}),
_grand AS (SELECT feature, avg(v) AS gm, count(*) AS n FROM _long GROUP BY feature),
_groups AS (SELECT feature, pos, label, count(*) AS nk, avg(v) AS mk, sum(v * v) - sum(v) * sum(v) / count(*) AS ssw_k
            FROM _long GROUP BY feature, pos, label),
_f AS (
  SELECT g.feature, any_value(g.pos) AS pos,
         (sum(g.nk * (g.mk - a.gm) * (g.mk - a.gm)) / (count(*) - 1))
         / (sum(g.ssw_k) / (any_value(a.n) - count(*))) AS f_value
  FROM _groups g JOIN _grand a USING (feature) GROUP BY g.feature)
SELECT feature, CAST(row_number() OVER (ORDER BY f_value DESC, pos) AS INTEGER) AS rank, f_value
FROM _f QUALIFY rank <= 10
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT event_id, CAST({_BUCKET.format(key='event_id')} AS INTEGER) AS bucket,
       CASE WHEN {_BUCKET.format(key='event_id')} < 30 THEN 'test' ELSE 'train' END AS side
FROM collider_events
"""

ACCURACY_SCORE_SQL = f"""
SELECT count(*) AS n,
       count(*) FILTER (WHERE (CASE WHEN m_wwbb < 1.0 THEN 1 ELSE 0 END) = label) AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (CASE WHEN m_wwbb < 1.0 THEN 1 ELSE 0 END) = label) / count(*) END AS accuracy
FROM collider_events
WHERE {_BUCKET.format(key='event_id')} < 30 AND label IS NOT NULL AND m_wwbb IS NOT NULL AND NOT (CAST(m_wwbb AS VARCHAR) ILIKE '%nan%')
"""

R2_SCORE_SQL = f"""
WITH _rows AS (
  SELECT route_id, travel_time_s AS y, {_BUCKET.format(key='segment_id')} < 30 AS is_test
  FROM segment_trips WHERE route_id IS NOT NULL AND travel_time_s IS NOT NULL AND NOT (CAST(travel_time_s AS VARCHAR) ILIKE '%nan%')),
_means AS (SELECT route_id, avg(y) AS p FROM _rows WHERE NOT is_test GROUP BY route_id),
_test AS (SELECT t.y, m.p FROM _rows t JOIN _means m USING (route_id) WHERE t.is_test)
SELECT count(*) AS n,
       CASE WHEN sum((y - (SELECT avg(y) FROM _test)) ^ 2) > 0
            THEN 1 - sum((y - p) ^ 2) / sum((y - (SELECT avg(y) FROM _test)) ^ 2) END AS r2
FROM _test
"""

ROC_AUC_SCORE_SQL = """
WITH _s AS (
  SELECT jet1_btag AS s, label = 1 AS pos FROM collider_events
  WHERE label IS NOT NULL AND jet1_btag IS NOT NULL AND NOT (CAST(jet1_btag AS VARCHAR) ILIKE '%nan%')),
_per AS (SELECT s, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS q FROM _s GROUP BY s),
_cum AS (SELECT s, p, q, coalesce(sum(q) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
         FROM _per)
SELECT CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(q) AS BIGINT) AS n_neg,
       CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(p * (below + q / 2.0)) / (sum(p) * sum(q)) END AS auc
FROM _cum
"""

_STATS = ", ".join(
    f"avg({c}) AS mean_{i}, stddev_samp({c}) AS sd_{i}, min({c}) AS lo_{i}, max({c}) AS hi_{i}"
    for i, c in enumerate(COLLIDER_FEATURES))

STANDARD_SCALED_FEATURES_SQL = f"""
WITH _ok AS (SELECT * FROM collider_events WHERE {_FINITE}),
_s AS (SELECT {_STATS} FROM _ok)
SELECT event_id, [{", ".join(f"CASE WHEN sd_{i} = 0 THEN 0.0 ELSE ({c} - mean_{i}) / sd_{i} END"
                             for i, c in enumerate(COLLIDER_FEATURES))}] AS scaled
FROM _ok, _s
"""

_MINMAX = [f"CASE WHEN hi_{i} = lo_{i} THEN 0.5 ELSE ({c} - lo_{i}) / (hi_{i} - lo_{i}) END"
           for i, c in enumerate(COLLIDER_FEATURES)]

MINMAX_SCALED_FEATURES_SQL = f"""
WITH _ok AS (SELECT * FROM collider_events WHERE {_FINITE}),
_s AS (SELECT {_STATS} FROM _ok)
SELECT event_id, [{", ".join(_MINMAX)}] AS scaled FROM _ok, _s
"""

# Hint K-N: rescale to [0, 1], then divide by the Euclidean norm of the rescaled vector.
PREPARED_FEATURES_SQL = f"""
WITH _ok AS (SELECT * FROM collider_events WHERE {_FINITE}),
_s AS (SELECT {_STATS} FROM _ok),
_m AS (SELECT event_id, [{", ".join(_MINMAX)}] AS v FROM _ok, _s),
_n AS (SELECT event_id, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS nrm FROM _m)
SELECT event_id, CASE WHEN nrm = 0 THEN v ELSE list_transform(v, lambda x: x / nrm) END AS features FROM _n
"""

# Split at each of space, tab, newline, vertical tab, form feed and carriage return;
# trailing empty tokens are dropped, an empty text is one empty token, and a text of
# separators only has no tokens.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

TOKENIZE_NOTES_SQL = f"""
WITH _t AS (
  SELECT note_id, lower(text) AS t, string_split_regex(lower(text), '[ \\t\\n\\x0B\\f\\r]') AS parts
  FROM rider_notes WHERE text IS NOT NULL)
SELECT note_id,
       CASE WHEN t = '' THEN ['']
            WHEN rtrim(t, {_WS}) = '' THEN CAST([] AS VARCHAR[])
            ELSE list_slice(parts, 1, len(parts) - (length(t) - length(rtrim(t, {_WS})))) END AS tokens
FROM _t
"""

SELECT_COMPLAINT_WORDS_SQL = """
WITH notes AS (SELECT note_id, text, label = 1.0 AS complaint FROM rider_notes WHERE text IS NOT NULL AND label IS NOT NULL),
words AS (
  SELECT DISTINCT note_id, complaint, unnest(string_split_regex(lower(text), '[ \\t\\n\\x0B\\f\\r]')) AS word FROM notes),
counts AS (
  SELECT word, count(*) AS n_notes, count(*) FILTER (complaint) AS n_complaints FROM words WHERE word <> '' GROUP BY word),
cells AS (
  SELECT counts.*, (SELECT count(*) FROM notes) AS n, (SELECT count(*) FILTER (complaint) FROM notes) AS p FROM counts),
-- For a table of two by two, the sum over the cells is n (ad - bc)^2 over the product of the four totals.
scored AS (
  SELECT word, n_notes, n_complaints,
         coalesce(n * power(n_complaints * (n - p - n_notes + n_complaints) - (n_notes - n_complaints) * (p - n_complaints), 2)
                  / nullif(CAST(n_notes AS DOUBLE) * (n - n_notes) * p * (n - p), 0), 0) AS chi_squared FROM cells)
SELECT word, CAST(row_number() OVER (ORDER BY round(chi_squared, 9) DESC, word) AS INTEGER) AS rank, n_notes, n_complaints, chi_squared
FROM scored QUALIFY rank <= greatest(1, (SELECT count(*) FROM scored) // 2)
"""
