"""Compare every query that has a SQL equivalent against DuckDB, using sample and edge-case tables."""

import pytest

from tepalkit.queries import (
    deployed,
    deployed_sql,
    features,
    features_sql,
    results,
    results_sql,
    searches,
    searches_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
    studies,
    studies_sql,
    uploads,
    uploads_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    uploads.csv_infer_schema: uploads_sql.INFERRED_COLUMNS,
    uploads.csv_reject_report: uploads_sql.LINE_STATUS_COUNTS,
    uploads.csv_load_typed: uploads_sql.TYPED_ROWS,
    uploads.csv_scan_inferred: uploads_sql.EXPORTED_FLOWERS,
    features.validate_flowers: features_sql.FAULTY_VALUES,
    features.label_index: features_sql.SPECIES_LABELS,
    features.label_index_apply: features_sql.LABELLED_DETERMINATIONS,
    features.assemble_features: features_sql.FEATURE_VECTORS,
    features.standard_scale: features_sql.STANDARDISED,
    features.minmax_scale: features_sql.MINMAX_SCALED,
    features.scale_new_readings: features_sql.SCALED_READINGS,
    features.prepare_model_input: features_sql.MODEL_INPUT,
    features.species_measurement_profile: features_sql.SPECIES_PROFILE,
    features.feature_correlation: features_sql.CORRELATIONS,
    features.class_separability: features_sql.SEPARABILITY,
    splits.split_train_test: splits_sql.SPLIT_ASSIGNMENTS,
    splits.kfold_assign: splits_sql.FOLDS,
    splits.split_class_balance: splits_sql.CLASS_BALANCE,
    searches.bayes_cv_scores: searches_sql.BAYES_FOLD_SCORES,
    searches.bayes_line_search: searches_sql.BAYES_STEPS,
    studies.bayes_tuned_job: studies_sql.TUNED_BAYES_RESULTS,
    studies.bayes_variants_confusion: studies_sql.BAYES_VARIANT_CONFUSION,
    results.saved_results_report_job: results_sql.RUN_METRICS,
    results.results_overwrite_latest: results_sql.LATEST_RESULTS,
    results.results_export_named: results_sql.NAMED_RESULTS,
    results.results_preview: results_sql.FIRST_ROWS,
    results.results_integrity_check: results_sql.INTEGRITY,
    results.runs_comparable_check: results_sql.COMPARABILITY,
    results.model_pair_disagreement: results_sql.DISAGREEMENT,
    results.per_class_metrics: results_sql.CLASS_METRICS,
    results.confusion_matrix: results_sql.CONFUSION_CELLS,
    results.model_leaderboard: results_sql.LEADERBOARD,
    results.train_test_gap: results_sql.ACCURACY_GAPS,
    results.most_confident_errors: results_sql.CONFIDENT_ERRORS,
    results.suspected_mislabels: results_sql.UNANIMOUS_ERRORS,
    results.run_probability_scores: results_sql.PROBABILITY_SCORES,
    results.confidence_calibration: results_sql.CALIBRATION,
    results.roc_curve: results_sql.ROC_POINTS,
    results.auc_one_vs_rest: results_sql.ROC_AREAS,
    deployed.batch_score_saved_model: deployed_sql.ALL_READINGS_CLASSIFIED,
    deployed.predictions_upsert: deployed_sql.CURRENT_PREDICTIONS,
    deployed.deployed_accuracy_by_site: deployed_sql.SITE_ACCURACY,
    streams.stream_score_readings: streams_sql.COMPLETE_READINGS_CLASSIFIED,
    streams.stream_csv_ingest: streams_sql.LOADED_ROWS_PER_SPECIES,
    streams.stream_run_metrics: streams_sql.METRICS_PER_SPLIT,
    streams.stream_bayes_update: streams_sql.BAYES_OF_ALL_FLOWERS,
    streams.stream_daily_range_check: streams_sql.DAILY_RANGES,
    streams.stream_confusion_late_labels: streams_sql.CURRENT_CONFUSION,
}
QUERIES = list(REFERENCE_SQL)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql(tables, answer, query):
    assert_matches_sql(answer(query), tables, REFERENCE_SQL[query])
