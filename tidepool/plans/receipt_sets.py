"""Receipt jobs that feed classifiers: importing exported text, encoding
columns, exact training sets, and reports that help to choose classes.

Each job takes ``(spark, tables_dir)``.  The ``*_SQL`` constants state the
same results in plain SQL over the tables (as views named after them);
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import lower_strip
from tidepool.operators import encoding as enc
from tidepool.operators import receipts as rc
from tidepool.plans.receipts import CLEAN_CTE, FIT_BEFORE, LINES_CTE, cleaned_lines, receipt_lines, sql_strip
from tidepool.session import output_dir
from tidepool.sources import stores
from tidepool.sources.files import split_record
from tidepool.sources.tables import read_table

RECORD = ["id", "product_text", "retailer", "category"]


def receipt_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported lines read by field position, lower-cased and stripped.

    Headers and empty lines are skipped.  Lines with broken quoting, too many
    fields or an id that is no whole number go to the table
    ``receipt_quarantine`` as they are.  Returns the written records."""
    lines = read_table(spark, tables_dir, "receipt_exports").where("line_no != 0 and line != ''")
    fields = F.transform(split_record(F.col("line"), len(RECORD)), lower_strip)
    parsed = lines.withColumn("fields", fields)
    number = F.get("fields", F.lit(0))
    parsed = parsed.withColumn("id", F.when(number.rlike(r"\A[0-9]+\z"), number.try_cast("long")))
    path = output_dir(spark, "receipt_records")
    texts = [F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(RECORD) if i]
    parsed.where("id is not null").select("line_id", "id", *texts).write.mode("overwrite").parquet(path)
    bad = parsed.where("id is null").select(*lines.columns)
    bad.write.mode("overwrite").parquet(output_dir(spark, "receipt_quarantine"))
    return spark.read.parquet(path)


_FIELD_SQL = ''',("(?:[^"]|"")*"|[^",][^,]*|)'''

RECEIPT_EXPORT_LOAD_SQL = f"""
WITH framed AS (SELECT line_id, ',' || line AS line FROM receipt_exports WHERE line_no <> 0 AND line <> ''),
parts AS (
  SELECT line_id, unnest(regexp_extract_all(line, '{_FIELD_SQL}', 1)) AS part,
         generate_subscripts(regexp_extract_all(line, '{_FIELD_SQL}', 1), 1) AS place
  FROM framed WHERE regexp_full_match(line, '(?:{_FIELD_SQL}){{1,4}}')),
plain AS (
  SELECT line_id, place,
         CASE WHEN starts_with(part, '"') THEN replace(substr(part, 2, length(part) - 2), '""', '"') ELSE part END AS part
  FROM parts),
fields AS (
  SELECT line_id, max(lower({sql_strip("part")})) FILTER (place = 1) AS number,
         max(lower({sql_strip("part")})) FILTER (place = 2) AS product_text,
         max(lower({sql_strip("part")})) FILTER (place = 3) AS retailer,
         max(lower({sql_strip("part")})) FILTER (place = 4) AS category
  FROM plain GROUP BY line_id)
SELECT line_id, TRY_CAST(number AS BIGINT) AS id, product_text, retailer, category
FROM fields WHERE regexp_full_match(number, '[0-9]+') AND TRY_CAST(number AS BIGINT) IS NOT NULL
"""


def receipt_training_set(
    spark: SparkSession, tables_dir: str, min_size: int = 1000, fraction: float = 0.8, seed: int = 7
) -> DataFrame:
    """Cleaned labelled lines with every class filled up to ``min_size`` rows,
    of which exactly ``fraction`` (rounded down) are for training.  Writes the
    parts as the tables ``train`` and ``test`` and returns both."""
    rows = cleaned_lines(spark, tables_dir).select("id", "clean_text", "category")
    balanced = rc.oversample(rows, "category", min_size, seed, order=["id", "clean_text"])
    split = rc.exact_split(balanced, fraction, seed)
    paths = {part: output_dir(spark, f"receipt_training_set/{part}") for part in ("train", "test")}
    for part, path in paths.items():
        split.where(F.col("part") == part).write.mode("overwrite").parquet(path)
    return spark.read.parquet(*paths.values())


def encode_lines(
    spark: SparkSession, tables_dir: str, columns: list[str], supplied: dict[str, DataFrame] | None = None,
    before: str = FIT_BEFORE,
) -> DataFrame:
    """Codes of several columns of all receipt lines.

    A column uses the mapping in ``supplied``, else one of the values scanned
    before the given day.  Values that it lacks are added, and the extended
    mapping is saved under the column's name."""
    lines = receipt_lines(spark, tables_dir)
    history = lines.where(F.col("scanned_at") < F.lit(before).cast("timestamp_ntz"))
    folder, mappings = output_dir(spark, "encoders"), {}
    for column in columns:
        mapping = (supplied or {}).get(column)
        mapping = enc.index_fit(history, column) if mapping is None else mapping
        stores.save_mapping(enc.extend_mapping(mapping, lines, column), folder, column)
        mappings[column] = stores.load_mapping(spark, folder, column)
    coded = enc.apply_mappings(lines.select("id", *columns), mappings)
    return coded.select("id", *[x for column in columns for x in (column, f"{column}_code")])


def receipt_class_chunks(spark: SparkSession, tables_dir: str, size: int = 3, k: int = 5) -> DataFrame:
    """Most and least frequent text chunks of every class, to see which classes
    substring rules can tell apart."""
    return rc.class_chunks(cleaned_lines(spark, tables_dir), "clean_text", "category", size, k)


RECEIPT_CLASS_CHUNKS_SQL = "WITH RECURSIVE " + LINES_CTE + "," + CLEAN_CTE + r"""
, ch AS (SELECT category, unnest(regexp_extract_all(replace(clean_text, ' ', ''), '(?s).{3}')) AS chunk
         FROM cleaned WHERE category IS NOT NULL),
c AS (SELECT category, chunk, count(*) AS n FROM ch GROUP BY ALL),
r AS (
  SELECT category, 'most' AS side, row_number() OVER (PARTITION BY category ORDER BY n DESC, chunk) AS rank, chunk, n FROM c
  UNION ALL
  SELECT category, 'least', row_number() OVER (PARTITION BY category ORDER BY n, chunk), chunk, n FROM c)
SELECT category, side, CAST(rank AS INTEGER) AS rank, chunk, n FROM r WHERE rank <= 5
"""


def receipt_facet_by_month(spark: SparkSession, tables_dir: str, facet: str = "word") -> DataFrame:
    """Monthly count and share of each value of one facet, to see new words,
    shops or classes come up."""
    return rc.facet_by_month(receipt_lines(spark, tables_dir), facet)


RECEIPT_FACET_BY_MONTH_SQL = "WITH " + LINES_CTE + r"""
, v AS (SELECT CAST(date_trunc('month', scanned_at) AS DATE) AS month, unnest(string_split(product_text, ' ')) AS value FROM lines),
c AS (SELECT month, value, count(*) AS n FROM v WHERE value <> '' GROUP BY ALL)
SELECT month, value, n, n / sum(n) OVER (PARTITION BY month) AS share,
       month = min(month) OVER (PARTITION BY value) AS is_new
FROM c
"""
