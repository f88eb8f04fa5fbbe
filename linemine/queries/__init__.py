"""Predefined jobs and reports over a collection (a folder of Parquet tables).

Each function takes a SparkSession and the collection's folder and returns a DataFrame. Functions
that write files use a scratch folder and return the output read back from it.
"""
