"""pointcluster: centroid-based clustering (Lloyd's algorithm) of large point tables on Spark.

The package reads raw point lines and saved model files, draws reproducible
starting centroids, runs the Lloyd loop for one or many fits in shared
distributed passes, and reports on fits, saved models and benchmark timings,
all as ordinary Spark DataFrames.

Layout:
  functions/  Column expressions: decimal parsing, vector distance, hashing.
  sources/    Table loading, raw point lines, saved model files, text files.
  operators/  Sampling, assignment, aggregation, the training loop, generators.
  plans/      Jobs over the catalog tables (requests, saved runs, timings, ...).
  streaming/  Structured Streaming ingest and labelling jobs.
"""

from pointcluster.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
