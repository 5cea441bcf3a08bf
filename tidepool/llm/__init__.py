"""Operators for preparing language-model training text.

Every module holds one operator with a general interface (DataFrames in and
out, paths as arguments) and one job ``(spark, tables_dir) -> DataFrame`` that
applies it to the whole ``documents`` table.
"""
