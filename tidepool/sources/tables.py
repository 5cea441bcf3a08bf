"""Schema-checked readers for the input tables.

Every job reads its inputs through :func:`read_table`, which compares the
file's own schema with the declared one before reading.  A file whose
columns or types differ fails the job at once instead of producing nulls
deep inside a plan.  Reading with the declared schema also lets Catalyst
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()
_I, _B, _TS = T.IntegerType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stones": _schema(
        ("id", _L), ("carats", _D), ("cert", _S), ("clarity", _S), ("color", _S),
        ("cut", _S), ("depth", _D), ("measurements", _S), ("polish", _S),
        ("regions", _S), ("shape", _S), ("symmetry", _S), ("table_percent", _D),
        ("vendor", _L), ("price", _D), ("retail", _D), ("log_price", _D),
        ("log_retail", _D),
    ),
    "stone_offers": _schema(
        ("id", _L), ("carats", _D), ("cert", _S), ("clarity", _S), ("color", _S),
        ("cut", _S), ("depth", _D), ("measurements", _S), ("polish", _S),
        ("regions", _S), ("shape", _S), ("symmetry", _S), ("table_percent", _D),
        ("vendor", _L),
    ),
    "game_log": _schema(
        ("game_id", _L), ("season", _S), ("game_date", T.DateType()),
        ("loc_abbr", _S), ("home_team", _S), ("away_team", _S),
        ("home_score", _L), ("away_score", _L), ("overtime", _B),
        ("overtime_count", _L),
    ),
    "venues": _schema(
        ("name", _S), ("abbrev", _S), ("full_name", _S), ("startdate", _I),
        ("enddate", _I),
    ),
    "result_pages": _schema(
        ("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S),
    ),
    "page_fetches": _schema(
        ("fetch_id", _L), ("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S),
    ),
    "receipt_lines": _schema(
        ("id", _L), ("product_text", _S), ("retailer", _S), ("category", _S),
        ("scanned_at", _TS),
    ),
    "receipt_exports": _schema(
        ("line_id", _L), ("file_name", _S), ("line_no", _I), ("line", _S),
    ),
    "retailer_spellings": _schema(("rank", _I), ("spelling", _S)),
    "letter_files": _schema(("file_id", _L), ("file_name", _S), ("text", _S)),
    "stopword_list": _schema(("line_no", _I), ("word", _S)),
    "lemmas": _schema(("token", _S), ("lemma", _S)),
    "contacts": _schema(
        ("id", _L), ("phone_num", _S), ("carrier", _S), ("msgtype", _S),
    ),
    "carrier_gateways": _schema(
        ("provider", _S), ("sms", _S), ("mms", _S), ("other", _S),
    ),
    "catalog_pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
}


class SchemaMismatch(ValueError):
    """A table file does not have the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    # Parquet timestamps without a zone may surface as either timestamp type,
    # depending on how the writer annotated them.
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(found, stamps) and isinstance(declared, stamps):
        return True
    return found == declared


def read_table(
    spark: SparkSession, tables_dir: str, name: str, with_order: bool = False
) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    ``with_order`` adds ``_file`` and ``_row`` (the row's index inside its
    file), which give the file order that lookup tables rely on
    ("the last row of a code wins").
    """
    declared = SCHEMAS[name]
    path = table_path(tables_dir, name)
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        + (found[f.name].simpleString() if f.name in found else "nothing")
        for f in declared.fields
        if f.name not in found or not _same_type(found[f.name], f.dataType)
    ]
    problems += [f"{name}: not expected" for name in found if name not in declared.names]
    if problems:
        raise SchemaMismatch(f"{path} does not match its schema: {problems}")
    df = spark.read.parquet(path)
    cols: list[Column] = [F.col(f.name).cast(f.dataType) for f in declared.fields]
    if with_order:
        cols += [
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        ]
    return df.select(*cols)


def file_order(df: DataFrame) -> Column:
    """Sortable position of a row read with ``with_order=True``."""
    return F.struct(df["_file"], df["_row"])
