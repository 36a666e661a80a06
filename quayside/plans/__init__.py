"""Whole jobs over a folder of input tables, each a function of ``(spark, data_dir)``."""
