"""Batch operators: DataFrame transformations and the jobs that write their results."""
