"""Small tables that the tests write themselves."""

from __future__ import annotations

from pathlib import Path

# Rows (doc_id, text, lang, source, n_chars) made up for the tests: nulls in
# every column, empty, repeated and very long texts, and characters outside
# the basic plane.
ODD = [
    (1, "The cat sat on the mat, didn't it?  Yes.", "en", "a", 40),
    (2, None, "en", "a", None),
    (3, "", None, "b", 0),
    (4, "same text here for two rows", "en", None, 27),
    (5, "same text here for two rows", "en", "a", 27),
    (5, "same text here for two rows", "en", "a", 27),
    (None, "a row without a key \U0001f600 über   wide\x1c space", "de", "a", 30),
    (7, "x" * 50_000, "en", "a", 50_000),
    (9, "word and another one \n\n" * 8_000, "en", "a", 184_000),
    (11, " \t\n", "en", "a", 3),
    (12, "<|endoftext|> is ordinary text", "en", "c", 30),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_documents(spark, folder: Path, rows=ODD, extra: str | None = None) -> str:
    """A ``documents`` table of ``rows``; ``extra`` adds a column of that name."""
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    if extra:
        from pyspark.sql import functions as F

        table = table.withColumn(extra, F.lit("extra"))
    table.write.parquet(f"{folder}/documents.parquet")
    return str(folder)
