"""The jobs under test, by name."""

from pelage.plans import evaluation, export, features, manifests, runs, scoring
from pelage.streaming import manifest_stream, metrics_stream, run_monitor, score_stream

SQL_JOBS = {
    "scan_folder": manifests.scan_folder,
    "ingest_labelled_folder": manifests.ingest_labelled_folder,
    "ingest_unlabelled_folder": manifests.ingest_unlabelled_folder,
    "class_census": manifests.class_census,
    "dataset_size": manifests.dataset_size,
    "split_sizes": manifests.split_sizes,
    "split_exact": manifests.split_exact,
    "sample_exact": manifests.sample_exact,
    "assign_training_batches": manifests.assign_training_batches,
    "assign_scoring_batches": manifests.assign_scoring_batches,
    "class_weights_balanced": manifests.class_weights_balanced,
    "class_weights_subsample": manifests.class_weights_subsample,
    "audit_labels": manifests.audit_labels,
    "validate_scored_rows": evaluation.validate_scored_rows,
    "predict_scored": evaluation.predict_scored,
    "row_cross_entropy": evaluation.row_cross_entropy,
    "batch_losses": evaluation.batch_losses,
    "evaluate_epoch": evaluation.evaluate_epoch,
    "running_accuracy": evaluation.running_accuracy,
    "compare_weight_modes": evaluation.compare_weight_modes,
    "suspect_labels": evaluation.suspect_labels,
    "run_history_upsert": runs.run_history_upsert,
    "early_stop_epochs": runs.early_stop_epochs,
    "early_stop_on_loss": runs.early_stop_on_loss,
    "best_epochs": runs.best_epochs,
    "run_summary": runs.run_summary,
    "lr_schedule": runs.lr_schedule,
    "resume_point": runs.resume_point,
    "checkpoint_audit": runs.checkpoint_audit,
    "validate_features": features.validate_features,
    "feature_store_upsert": features.feature_store_upsert,
    "training_set_assembly": features.training_set_assembly,
    "missing_features": features.missing_features,
    "score_head": scoring.score_head,
    "score_unlabelled": scoring.score_unlabelled,
    "validate_checkpoint": scoring.validate_checkpoint,
    "map_labels": export.map_labels,
    "coerce_and_sort_ids": export.coerce_and_sort_ids,
    "reconcile_counts": export.reconcile_counts,
    "export_submission": export.export_submission,
    "audit_submission": export.audit_submission,
    "preview_submission": export.preview_submission,
    "prediction_distribution": export.prediction_distribution,
    "inference_to_submission": export.inference_to_submission,
    "incremental_manifest": manifest_stream.incremental_manifest,
    "epoch_metrics_stream": metrics_stream.epoch_metrics_stream,
    "stream_run_monitor": run_monitor.stream_run_monitor,
    "stream_score_new_features": score_stream.stream_score_new_features,
}
