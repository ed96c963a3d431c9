"""Evaluate scores against labels and build outreach lists.

Functions take a DataFrame with a `score` column and, where required, a `quit_plan` label. `by` lists
the grouping columns, so any number of runs can be evaluated in one job.
"""
