"""Whole jobs: each takes ``(spark, tables_dir)``, reads the tables it
needs, composes operators and returns (and where asked, writes) a result."""
