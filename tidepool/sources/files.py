"""Delimited text files: tables with a header row, positional records,
and writing a table back as CSV.

Reading with a declared schema needs no inference pass; ``infer=True``
samples the file once to guess types.  Records files are read by
position with every field a string, then lower-cased and stripped, and
short rows get nulls in their missing fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.text import lower_strip, ustrip

NULL_TEXT = "\\N"
# A comma and the field after it: quoted, with doubled quotes inside, or plain.
FIELD = ',("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*|)'


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, key: str | None = None,
    infer: bool = False,
) -> DataFrame:
    """A CSV file with a header row.  With ``schema`` the columns are read
    as declared; otherwise types are inferred (``infer``) or left as
    strings.  ``key`` names a column that must be unique and non-null;
    a file breaking that fails the read."""
    reader = (
        spark.read.option("header", True)
        .option("nullValue", NULL_TEXT)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    df = reader.csv(path)
    if key is not None:
        bad = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNull() | (F.col("n") > 1))
        if bad.limit(1).count():
            raise ValueError(f"{key} is not a unique non-null key of {path}")
    return df


def read_records(
    spark: SparkSession, path: str, names: list[str], lower: bool = True, header: bool = True
) -> DataFrame:
    """Rows of a delimited file by position: the i-th field is named
    ``names[i]``, every field a string, lower-cased (``lower``) and
    stripped; missing trailing fields are null."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    df = (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", True)
        .csv(path)
    )
    clean = lower_strip if lower else ustrip
    return df.select(*[clean(n).alias(n) for n in names])


def split_record(line: Column, most: int) -> Column:
    """Fields of a comma-separated line as an array.  A field that starts with
    a double quote ends at the next single one; two inside mean one.  Null if
    the line has over ``most`` fields, or a quoted field that does not close or
    has text behind its closing quote."""
    line = F.concat(F.lit(","), line)
    fields = F.transform(
        F.regexp_extract_all(line, F.lit(FIELD), 1),
        lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    return F.when(line.rlike(rf"\A(?:{FIELD}){{1,{most}}}\z"), fields)


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header row, replacing earlier output.
    Nulls are written as ``\\N`` so that they differ from empty strings."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", NULL_TEXT)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
