"""Runnable jobs: each takes a SparkSession and the folder of landed tables and
returns the DataFrame it computes (writing its own tables where that is the job)."""
