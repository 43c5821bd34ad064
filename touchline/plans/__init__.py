"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result. Jobs that
persist tables or models also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent queries in plain DuckDB SQL.
"""
