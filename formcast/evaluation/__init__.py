"""Evaluation metrics for any DataFrame with a ``probability`` and a 0/1 ``winner`` column."""
