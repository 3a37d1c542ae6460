"""Spark jobs and reports for sensor network data.

Each takes a Spark session and the directory of its input tables, and returns its main result. Those with an
``output`` argument also write tables there, by default to a new directory under ``spark.checkpoint.dir``.
"""
