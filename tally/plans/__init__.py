"""Table jobs: each ``name(spark, data_dir)`` reads the tables of a data folder and returns a DataFrame.

The transformation behind every job takes plain DataFrames, so it can run on
other inputs (text files, CSV, streams) as well.
"""
