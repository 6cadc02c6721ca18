"""Scalar expressions built as Spark SQL strings so that DataFrame jobs and catalog views share one definition."""
