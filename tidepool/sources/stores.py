"""Named stores: fitted mappings saved as Parquet under a name, and encoded
text rows kept as pipe-joined code text in CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENCODED_SCHEMA = "id long, product_text string, stored string"


class UnknownName(KeyError):
    """No mapping was saved under the requested name."""


def _mapping_path(folder: str, name: str) -> str:
    if not name or "/" in name or name.startswith("."):
        raise ValueError(f"not a mapping name: {name!r}")
    return f"{folder.rstrip('/')}/{name}.mapping"


def save_mapping(mapping: DataFrame, folder: str, name: str) -> str:
    """Write a fitted mapping under ``name`` (replacing an earlier one)."""
    path = _mapping_path(folder, name)
    mapping.write.mode("overwrite").parquet(path)
    return path


def load_mapping(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the mapping saved under ``name``; an unknown name fails."""
    path = _mapping_path(folder, name)
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise UnknownName(name) from exc
        raise


def write_encoded(df: DataFrame, folder: str) -> None:
    """Write ``(id, product_text, stored)`` rows as CSV, replacing earlier
    output."""
    (
        df.select("id", "product_text", "stored")
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "\\N")
        .csv(folder)
    )


def read_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Read encoded rows back as text, so codes keep their leading zeros."""
    return (
        spark.read.schema(ENCODED_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\\N")
        .csv(folder)
        .withColumn("stored", F.coalesce(F.col("stored"), F.lit("")))
    )
