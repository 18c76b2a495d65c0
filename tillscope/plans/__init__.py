"""Business analyses.

Each module has two layers: plans that transform DataFrames into a DataFrame, and reports that take a SparkSession and
a data directory, read only the tables and columns they need, and apply a plan.
"""
