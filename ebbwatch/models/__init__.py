"""Training, persistence, scoring and explainability for churn models."""
