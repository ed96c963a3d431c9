"""Member-retention analytics on Spark: cohorts, churn labels, features, models and evaluation."""

__version__ = "0.1.0"
