"""Every job that has reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from modelrank.plans import drift, log_sql, prep, prep_sql, profile, profile_sql, service, service_sql, visits
from tests.conftest import assert_same_rows, duck

CASES = [
    (visits.stop_visits, log_sql.STOP_VISITS_SQL),
    (visits.clean_ping_lines, log_sql.CLEAN_PING_LINES_SQL),
    (visits.ping_typed_scan, log_sql.PING_TYPED_SCAN_SQL),
    (visits.ping_epoch_seconds, log_sql.PING_EPOCH_SECONDS_SQL),
    (visits.strip_quotes, log_sql.STRIP_QUOTES_SQL),
    (visits.ping_sessions, log_sql.PING_SESSIONS_SQL),
    (visits.ping_time_buckets, log_sql.PING_TIME_BUCKETS_SQL),
    (visits.pings_for_route, log_sql.PINGS_FOR_ROUTE_SQL),
    (visits.ping_rejects, log_sql.PING_REJECTS_SQL),
    (visits.ping_quality_summary, log_sql.PING_QUALITY_SUMMARY_SQL),
    (visits.ping_features, log_sql.PING_FEATURES_SQL),
    (visits.hourly_ping_counts, log_sql.HOURLY_PING_COUNTS_SQL),
    (visits.bus_daily_activity, log_sql.BUS_DAILY_ACTIVITY_SQL),
    (visits.visit_duration_profile, log_sql.VISIT_DURATION_PROFILE_SQL),
    (visits.indexed_visits, log_sql.INDEXED_VISITS_SQL),
    (visits.visits_text_export, log_sql.VISITS_TEXT_EXPORT_SQL),
    (visits.segment_times_from_log, log_sql.SEGMENT_TIMES_FROM_LOG_SQL),
    (service.bus_headways, service_sql.BUS_HEADWAYS_SQL),
    (service.arrival_board, service_sql.ARRIVAL_BOARD_SQL),
    (drift.feature_drift, drift.FEATURE_DRIFT_SQL),
    (profile.preview_rows, profile_sql.PREVIEW_ROWS_SQL),
    (profile.complete_rows, profile_sql.COMPLETE_ROWS_SQL),
    (profile.dataset_shape, profile_sql.DATASET_SHAPE_SQL),
    (profile.column_cardinality, profile_sql.COLUMN_CARDINALITY_SQL),
    (profile.describe_columns, profile_sql.DESCRIBE_COLUMNS_SQL),
    (profile.class_balance, profile_sql.CLASS_BALANCE_SQL),
    (profile.histogram, profile_sql.HISTOGRAM_SQL),
    (profile.density, profile_sql.DENSITY_SQL),
    (profile.correlation, profile_sql.CORRELATION_SQL),
    (profile.pair_grid, profile_sql.PAIR_GRID_SQL),
    (profile.box_stats, profile_sql.BOX_STATS_SQL),
    (profile.segment_travel_time_by_hour, profile_sql.SEGMENT_TRAVEL_TIME_BY_HOUR_SQL),
    (profile.csv_export_reload, profile_sql.CSV_EXPORT_RELOAD_SQL),
    (prep.frequency_index, prep_sql.FREQUENCY_INDEX_SQL),
    (prep.label_index, prep_sql.LABEL_INDEX_SQL),
    (prep.encode_categoricals, prep_sql.ENCODE_CATEGORICALS_SQL),
    (prep.l2_normalized_features, prep_sql.L2_NORMALIZED_FEATURES_SQL),
    (prep.standard_scaled_features, prep_sql.STANDARD_SCALED_FEATURES_SQL),
    (prep.minmax_scaled_features, prep_sql.MINMAX_SCALED_FEATURES_SQL),
    (prep.prepared_features, prep_sql.PREPARED_FEATURES_SQL),
    (prep.select_features, prep_sql.SELECT_FEATURES_SQL),
    (prep.train_test_split, prep_sql.TRAIN_TEST_SPLIT_SQL),
    (prep.tokenize_notes, prep_sql.TOKENIZE_NOTES_SQL),
    (prep.select_complaint_words, prep_sql.SELECT_COMPLAINT_WORDS_SQL),
    (prep.accuracy_score, prep_sql.ACCURACY_SCORE_SQL),
    (prep.r2_score, prep_sql.R2_SCORE_SQL),
    (prep.roc_auc_score, prep_sql.ROC_AUC_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir).collect()
    want = duck(data_dir).execute(sql).fetchall()
    digits = 4 if job.__name__ in ("density",) else 6
    assert_same_rows(got, want, digits)
