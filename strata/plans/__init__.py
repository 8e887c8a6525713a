"""Pipelines, reports and the runnable jobs built from the operators."""
