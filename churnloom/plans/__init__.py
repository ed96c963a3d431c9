"""Scheduled jobs for feature generation, training, scoring and run evaluation."""
