"""Cleaning, filtering and formatting steps for language-model training data.

Each module holds one step as a function of DataFrames; ``jobs`` applies the
steps to the tables of a folder.  Steps that need per-document array work run
numpy inside Arrow batches, so Spark keeps the partitioning and the shuffles.
"""
