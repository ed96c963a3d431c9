"""Fitting, tuning, explaining and applying churn models.

Training rows stay partitioned on the cluster. Only aggregates whose size is determined by the model,
such as gradient histograms, are collected to the driver.
"""
