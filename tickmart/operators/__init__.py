"""Batch operators: each is a DataFrame -> DataFrame function on Spark expressions."""
