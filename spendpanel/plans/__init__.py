"""Analysis pipelines, with one subpackage per subject area.

Each module has two layers. Transforms take and return DataFrames and can be used on any input.
Jobs take ``(spark, data_dir)``, read the input tables and return the result; those that write
tables also take ``out_dir``. A ``.sql`` file next to a job holds a DuckDB reference
implementation, and the tests compare the two results.
"""
