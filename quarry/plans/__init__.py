"""Runnable jobs: each function takes a SparkSession and the folder holding the input tables."""
