"""Train, validate, explain and apply the churn and revenue models."""
