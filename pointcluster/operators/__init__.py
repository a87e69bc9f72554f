"""Clustering operators on DataFrames: sampling, assignment, aggregation, training, generation."""
