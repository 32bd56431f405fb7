"""The reports: one module per kind of input.

Each module has ``DataFrame -> DataFrame`` functions for the analyses, and thin
functions of ``(spark, tables_dir)`` that read ``<tables_dir>/<table>.parquet`` and run
one report over the whole tables.
"""
