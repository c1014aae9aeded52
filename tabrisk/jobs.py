"""Index of the jobs by name, for the command line and the tests.

Every job takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from tabrisk.plans import patient_reports as pr
from tabrisk.plans import run_reports as rr

JOBS = {
    # Reports over exported predictions and importances.
    "accuracy_by_run": rr.accuracy_by_run,
    "confusion_matrix": rr.confusion_matrix,
    "label_metrics": rr.label_metrics,
    "classification_report": rr.classification_report,
    "roc_auc": rr.roc_auc,
    "approx_roc_auc": rr.approx_roc_auc,
    "roc_curve_points": rr.roc_curve_points,
    "model_leaderboard": rr.model_leaderboard,
    "metrics_by_gender": rr.metrics_by_gender,
    "best_run_per_experiment": rr.best_run_per_experiment,
    "compare_run_auc": rr.compare_run_auc,
    "bootstrap_run_auc": rr.bootstrap_run_auc,
    "calibrate_run_risks": rr.calibrate_run_risks,
    "extract_positive_probability": rr.extract_positive_probability,
    "assign_risk_tiers": rr.assign_risk_tiers,
    "risk_histogram": rr.risk_histogram,
    "risk_tier_counts_by_run": rr.risk_tier_counts_by_run,
    "top_risk_patients": rr.top_risk_patients,
    "ensemble_risk_average": rr.ensemble_risk_average,
    "audit_prediction_exports": rr.audit_prediction_exports,
    "export_prediction_details": rr.export_prediction_details,
    "write_prediction_csv": rr.write_prediction_csv,
    "rank_exported_importances": rr.rank_exported_importances,
    "importance_by_algorithm": rr.importance_by_algorithm,
    # Patient profile and preparation.
    "clean_patient_records": pr.clean_patient_records,
    "drop_incomplete_patients": pr.drop_incomplete_patients,
    "impute_bmi_mean": pr.impute_bmi_mean,
    "schema_profile": pr.schema_profile,
    "describe_numeric": pr.describe_numeric,
    "describe_categorical": pr.describe_categorical,
    "null_profile": pr.null_profile,
    "category_counts": pr.category_counts,
    "class_share": pr.class_share,
    "imbalance_ratio": pr.imbalance_ratio,
    "distinct_levels": pr.distinct_levels,
    "density_by_class": pr.density_by_class,
    "box_stats": pr.box_stats,
    "feature_label_spread": pr.feature_label_spread,
    "approx_numeric_quantiles": pr.approx_numeric_quantiles,
    "stroke_rate_by_subgroup": pr.stroke_rate_by_subgroup,
    "feature_correlations": pr.feature_correlations,
    "risk_factor_significance": pr.risk_factor_significance,
    "audit_patient_export": pr.audit_patient_export,
    "map_category_codes": pr.map_category_codes,
    "minmax_scale_features": pr.minmax_scale_features,
    "string_index_levels": pr.string_index_levels,
    "one_hot_encode": pr.one_hot_encode,
    "assemble_feature_vectors": pr.assemble_feature_vectors,
    "standard_scale_features": pr.standard_scale_features,
    "sample_with_replacement": pr.sample_with_replacement,
    "oversample_minority": pr.oversample_minority,
    "random_split": pr.random_split,
    "exact_split": pr.exact_split,
    "stratified_folds": pr.stratified_folds,
    "balanced_class_weights": pr.balanced_class_weights,
    "load_patient_csv": pr.load_patient_csv,
    "load_table_with_fallback": pr.load_table_with_fallback,
    "patient_eda_report": pr.patient_eda_report,
    "adjusted_risk_factors": pr.adjusted_risk_factors,
}

from tabrisk.plans import request_reports as rqr

JOBS.update({
    "parse_request_bodies": rqr.parse_request_bodies,
    "validate_requests": rqr.validate_requests,
    "apply_request_defaults": rqr.apply_request_defaults,
    "dedupe_requests": rqr.dedupe_requests,
    "request_rejects_by_site": rqr.request_rejects_by_site,
    "monitor_request_drift": rqr.monitor_request_drift,
    "frequent_fault_sets": rqr.frequent_fault_sets,
    "site_reject_rates": rqr.site_reject_rates,
    "request_bursts": rqr.request_bursts,
})

from tabrisk.plans import training as tr

JOBS.update({
    "train_stroke_model": tr.train_stroke_model,
    "fit_boosted_trees": tr.fit_boosted_trees,
    "feature_importance": tr.feature_importance,
    "score_patient_table": tr.score_patient_table,
    "refresh_risk_dashboard": tr.refresh_risk_dashboard,
    "score_request_batch": tr.score_request_batch,
    "gender_stratified_models": tr.gender_stratified_models,
    "explain_predictions": tr.explain_predictions,
    "explain_risk_by_gender": tr.explain_risk_by_gender,
    "conformal_risk_sets": tr.conformal_risk_sets,
    "repair_rejected_requests": tr.repair_rejected_requests,
    "find_missed_stroke_groups": tr.find_missed_stroke_groups,
})

from tabrisk.plans import comparison as cmp

JOBS.update({
    "fit_decision_tree": cmp.fit_decision_tree,
    "fit_random_forest": cmp.fit_random_forest,
    "fit_logistic_regression": cmp.fit_logistic_regression,
    "fit_rbf_svm": cmp.fit_rbf_svm,
    "knn_classify_patients": cmp.knn_classify_patients,
    "tune_knn_grid": cmp.tune_knn_grid,
    "refit_final_model": cmp.refit_final_model,
    "smote_oversample": cmp.smote_oversample,
    "compare_imbalance_remedies": cmp.compare_imbalance_remedies,
})

from tabrisk.plans import tuning

JOBS.update({
    "tune_model_grid": tuning.tune_model_grid,
    "compare_classifiers": tuning.compare_classifiers,
})
