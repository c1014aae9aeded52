"""MLlib estimators, pipelines, persistence and tuning."""
