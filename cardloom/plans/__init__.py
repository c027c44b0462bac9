"""Batch jobs, organised by domain.

Each module has two layers. Jobs take DataFrames, paths and tables, and are the scheduler's entry
points. Queries take ``(spark, data_dir)``, run a job on the input tables with its outputs written
to scratch space, and return the result.
"""
