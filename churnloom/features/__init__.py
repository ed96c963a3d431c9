"""Build cohorts, churn labels and the feature table from warehouse tables."""
