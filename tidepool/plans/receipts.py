"""Receipt-line jobs: loading, noise removal, counts, balancing, splits,
index codes, prefix-code features, similarity pairs and substring rules.

Each job takes ``(spark, tables_dir)``.  The ``*_SQL`` constants state the
same results in plain SQL over the tables (as views named after them);
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import encoding as enc
from tidepool.operators import receipts as rc
from tidepool.operators.joins import collect_bounded
from tidepool.operators.similarity import edit_similarity_pairs, hamming_pairs
from tidepool.session import cut_lineage, output_dir
from tidepool.sources import stores
from tidepool.sources.tables import read_table

# Noise spellings are a lookup list; more than this many is a mistake.
MAX_PATTERNS = 10_000
DEFAULT_TARGET = "tax"


def receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.load_receipts(read_table(spark, tables_dir, "receipt_lines"))


def noise_patterns(spark: SparkSession, tables_dir: str) -> list[str]:
    """Retailer spellings in priority order (rank 1 first)."""
    rows = collect_bounded(
        read_table(spark, tables_dir, "retailer_spellings").orderBy("rank", "spelling").select("spelling"),
        MAX_PATTERNS, "retailer spellings",
    )
    return [r["spelling"] for r in rows if r["spelling"]]


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded lines with ``clean_text`` (retailer spellings removed)."""
    patterns = noise_patterns(spark, tables_dir)
    lines = receipt_lines(spark, tables_dir)
    return lines.withColumn("clean_text", rc.strip_noise(F.col("product_text"), patterns))


# Strip of Unicode white space in DuckDB (its \s is ASCII only).
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


LINES_CTE = f"""
lines AS (
  SELECT id, lower({sql_strip('product_text')}) AS product_text,
         lower({sql_strip('retailer')}) AS retailer,
         lower({sql_strip('category')}) AS category, scanned_at
  FROM receipt_lines)
"""

# Retailer spellings removed one at a time, first-ranked present first,
# until none is left (a recursive query over the distinct texts).
CLEAN_CTE = f"""
pats AS (SELECT rank, spelling FROM retailer_spellings WHERE spelling <> ''),
texts AS (SELECT DISTINCT product_text AS t0 FROM lines),
steps(t0, t, hit) AS (
  SELECT t0, t0, (SELECT spelling FROM pats WHERE contains(t0, spelling) ORDER BY rank LIMIT 1)
  FROM texts
  UNION ALL
  SELECT t0, nt, (SELECT spelling FROM pats WHERE contains(nt, spelling) ORDER BY rank LIMIT 1)
  FROM (SELECT t0, {sql_strip("replace(t, hit, '')")} AS nt FROM steps WHERE hit IS NOT NULL)),
cleaned AS (
  SELECT l.*, s.t AS clean_text FROM lines l JOIN steps s ON s.t0 = l.product_text AND s.hit IS NULL)
"""


def load_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines with every text field lower-cased and stripped."""
    return receipt_lines(spark, tables_dir)


LOAD_RECEIPT_LINES_SQL = "WITH " + LINES_CTE + " SELECT * FROM lines"


def strip_retailer_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product text with retailer spellings removed in priority order."""
    return cleaned_lines(spark, tables_dir).select("id", "product_text", "clean_text")


STRIP_RETAILER_NOISE_SQL = (
    "WITH RECURSIVE " + LINES_CTE + "," + CLEAN_CTE
    + " SELECT id, product_text, clean_text FROM cleaned"
)


def receipt_frequency_tables(spark: SparkSession, tables_dir: str, top_n: int = 20) -> DataFrame:
    """Top ``top_n`` pieces, words, characters, retailers and categories."""
    return rc.frequency_tables(receipt_lines(spark, tables_dir), "product_text", top_n)


RECEIPT_FREQUENCY_TABLES_SQL = "WITH " + LINES_CTE + r"""
, tagged AS (
  SELECT 'piece' AS facet, unnest(regexp_extract_all(replace(product_text, ' ', ''), '(?s).{1,5}')) AS value FROM lines
  UNION ALL SELECT 'word', unnest(list_filter(string_split(product_text, ' '), lambda x: x <> '')) FROM lines
  UNION ALL SELECT 'char', unnest(regexp_extract_all(product_text, '(?s).')) FROM lines
  UNION ALL SELECT 'retailer', retailer FROM lines
  UNION ALL SELECT 'category', category FROM lines),
c AS (SELECT facet, value, count(*) AS n FROM tagged WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT facet, value, n, round(n / sum(n) OVER (PARTITION BY facet), 10) AS share,
             row_number() OVER (PARTITION BY facet ORDER BY n DESC, value) AS rank FROM c)
SELECT facet, value, n, share, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 20
"""


def receipt_keywords_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and within-class share of each word per category."""
    return rc.keywords_by_class(receipt_lines(spark, tables_dir))


RECEIPT_KEYWORDS_BY_CLASS_SQL = "WITH " + LINES_CTE + r"""
, w AS (SELECT category, unnest(list_filter(string_split(product_text, ' '), lambda x: x <> '')) AS word
        FROM lines WHERE category IS NOT NULL),
c AS (SELECT category, word, count(*) AS n FROM w GROUP BY ALL)
SELECT category, word, n, n / sum(n) OVER (PARTITION BY category) AS share FROM c
"""


def receipt_oversample(
    spark: SparkSession, tables_dir: str, min_size: int = 1000, seed: int = 7
) -> DataFrame:
    """Every labelled line, plus lines drawn with replacement from each
    class below ``min_size`` until it has ``min_size`` rows."""
    rows = receipt_lines(spark, tables_dir).select("id", "product_text", "retailer", "category")
    return rc.oversample(rows, "category", min_size, seed, order=["id", "product_text", "retailer"])


def receipt_synthetic_padding(
    spark: SparkSession, tables_dir: str, min_size: int = 1000, seed: int = 7
) -> DataFrame:
    """Labelled lines plus synthetic texts for classes below ``min_size``,
    drawn from each class's character distribution."""
    return rc.synthesize_text(receipt_lines(spark, tables_dir), "product_text", "category", min_size, seed)


def receipt_train_test_split(
    spark: SparkSession, tables_dir: str, seed: int = 2024, fraction: float = 0.8
) -> DataFrame:
    """Repeatable split of labelled lines by a hash of seed and id."""
    rows = receipt_lines(spark, tables_dir).where(F.col("category").isNotNull())
    return rc.split_parts(rows, "id", seed, fraction).select("id", "category", "part")


def receipt_edit_similarity(spark: SparkSession, tables_dir: str, min_sim: float = 0.9) -> DataFrame:
    """Pairs of distinct cleaned texts with edit similarity >= ``min_sim``."""
    return edit_similarity_pairs(cleaned_lines(spark, tables_dir), "clean_text", min_sim)


RECEIPT_EDIT_SIMILARITY_SQL = (
    "WITH RECURSIVE " + LINES_CTE + "," + CLEAN_CTE + r"""
, d AS (SELECT DISTINCT clean_text AS t FROM cleaned),
p AS (SELECT a.t AS left_text, b.t AS right_text, greatest(length(a.t), length(b.t)) AS l
      FROM d a JOIN d b ON abs(length(a.t) - length(b.t)) <= 0.11 * greatest(length(a.t), length(b.t))),
s AS (SELECT left_text, right_text,
             CASE WHEN l = 0 THEN 1.0 ELSE round((l - levenshtein(left_text, right_text)) / l, 3) END AS sim
      FROM p)
SELECT left_text, right_text, sim::DOUBLE AS sim FROM s WHERE sim >= 0.9
"""
)


def receipt_chunk_mining(
    spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET, size: int = 3, n: int = 5
) -> DataFrame:
    """The ``n`` most frequent ``size``-character chunks of target-class
    cleaned texts."""
    rows = cleaned_lines(spark, tables_dir)
    return rc.top_chunks(rows, "clean_text", "category", target, size, n).select("chunk", "n", "rank")


RECEIPT_CHUNK_MINING_SQL = (
    "WITH RECURSIVE " + LINES_CTE + "," + CLEAN_CTE + r"""
, ch AS (SELECT unnest(regexp_extract_all(replace(clean_text, ' ', ''), '(?s).{3}')) AS chunk
         FROM cleaned WHERE category = 'tax'),
c AS (SELECT chunk, count(*) AS n FROM ch GROUP BY chunk)
SELECT chunk, n, CAST(row_number() OVER (ORDER BY n DESC, chunk) AS INTEGER) AS rank
FROM c ORDER BY n DESC, chunk LIMIT 5
"""
)


def receipt_rule_predict(
    spark: SparkSession, tables_dir: str, rules: list[str] | None = None, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Target class for lines containing a rule substring or all digits."""
    rules = [DEFAULT_TARGET] if rules is None else rules
    return rc.rule_predict(cleaned_lines(spark, tables_dir), rules, target).select(
        "id", "clean_text", "predicted"
    )


PREDICT_CTE = r"""
predicted AS (
  SELECT *, CASE WHEN contains(replace(clean_text, ' ', ''), 'tax')
                   OR regexp_full_match(product_text, '[0-9]+') THEN 'tax' END AS predicted
  FROM cleaned)
"""

RECEIPT_RULE_PREDICT_SQL = (
    "WITH RECURSIVE " + LINES_CTE + "," + CLEAN_CTE + "," + PREDICT_CTE
    + " SELECT id, clean_text, predicted FROM predicted"
)


def receipt_rule_confusion(
    spark: SparkSession, tables_dir: str, rules: list[str] | None = None, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Confusion counts and false-positive rate of a rule set."""
    rules = [DEFAULT_TARGET] if rules is None else rules
    return rc.confusion_table(cleaned_lines(spark, tables_dir), rules, target)


RECEIPT_RULE_CONFUSION_SQL = (
    "WITH RECURSIVE " + LINES_CTE + "," + CLEAN_CTE + "," + PREDICT_CTE + r"""
, c AS (
  SELECT count(*) FILTER (WHERE predicted IS NOT NULL AND category = 'tax') AS tp,
         count(*) FILTER (WHERE predicted IS NULL AND category = 'tax') AS fn,
         count(*) FILTER (WHERE predicted IS NOT NULL AND category <> 'tax') AS fp,
         count(*) FILTER (WHERE predicted IS NULL AND category <> 'tax') AS tn
  FROM predicted WHERE category IS NOT NULL)
SELECT tp, fn, fp, tn, CASE WHEN fp + tn = 0 THEN NULL ELSE fp / (fp + tn) END AS fp_rate FROM c
"""
)


def fit_rules(spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET, **params) -> rc.RuleFit:
    return rc.rule_fit(cleaned_lines(spark, tables_dir), target=target, **params)


def rules_table(spark: SparkSession, fit: rc.RuleFit) -> DataFrame:
    rows = [(i + 1, r, fit.size, fit.passes) for i, r in enumerate(fit.rules)]
    return spark.createDataFrame(rows, "position int, rule string, size int, passes int")


def receipt_rule_fit(spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Up to 5 substring rules for the target class, learned by adjusting
    the chunk size until the false-positive rate is in [0, 0.1]."""
    return rules_table(spark, fit_rules(spark, tables_dir, target))


def receipt_classify_job(spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Whole receipt job: learn rules, predict every line, write the rules
    and the predictions (replacing earlier output); returns the written
    predictions."""
    lines = cleaned_lines(spark, tables_dir)
    fit = rc.rule_fit(lines, target=target)
    rules_path = output_dir(spark, "receipt_rules")
    preds_path = output_dir(spark, "receipt_predictions")
    rules_table(spark, fit).write.mode("overwrite").parquet(rules_path)
    preds = rc.rule_predict(lines, fit.rules, target).select(
        "id", "clean_text", "predicted", F.col("category").alias("label")
    )
    preds.write.mode("overwrite").parquet(preds_path)
    return spark.read.parquet(preds_path)


def receipt_head_tail(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First and last ``n`` lines in scan order."""
    out = rc.head_tail(receipt_lines(spark, tables_dir), ["scanned_at", "id", "product_text"], n)
    return out.select("end", "pos", "id", "product_text", "retailer", "category", "scanned_at")


RECEIPT_HEAD_TAIL_SQL = "WITH " + LINES_CTE + r"""
, h AS (SELECT 'head' AS "end", row_number() OVER (ORDER BY scanned_at, id, product_text) AS pos, * FROM lines),
t AS (SELECT row_number() OVER (ORDER BY scanned_at DESC, id DESC, product_text DESC) AS back, * FROM lines),
tt AS (SELECT 'tail' AS "end", row_number() OVER (ORDER BY scanned_at, id, product_text) AS pos, *
       FROM (SELECT * EXCLUDE (back) FROM t WHERE back <= 10))
SELECT "end", CAST(pos AS INTEGER) AS pos, id, product_text, retailer, category, scanned_at FROM h WHERE pos <= 10
UNION ALL
SELECT "end", CAST(pos AS INTEGER), id, product_text, retailer, category, scanned_at FROM tt
"""


# ------------------------------------------------------------ index codes

FIT_BEFORE = "2017-01-01"


def category_index(spark: SparkSession, tables_dir: str, start: int = 0, before: str = FIT_BEFORE) -> DataFrame:
    history = receipt_lines(spark, tables_dir).where(F.col("scanned_at") < F.lit(before).cast("timestamp_ntz"))
    return enc.index_fit(history, "category", start)


def receipt_category_index(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """Index code of the categories seen before 2017, in value order."""
    return category_index(spark, tables_dir, start)


INDEX_CTE = r"""
idx AS (
  SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS BIGINT) AS code
  FROM (SELECT DISTINCT category AS value FROM lines
        WHERE category IS NOT NULL AND scanned_at < TIMESTAMP '2017-01-01'))
"""

RECEIPT_CATEGORY_INDEX_SQL = "WITH " + LINES_CTE + "," + INDEX_CTE + " SELECT value, code FROM idx"


def encode_categories(spark: SparkSession, tables_dir: str, errors: str = "update") -> tuple[DataFrame, DataFrame]:
    """Encoded lines and the (possibly extended) mapping."""
    mapping = category_index(spark, tables_dir)
    rows = receipt_lines(spark, tables_dir).select("id", "category")
    return enc.index_transform(rows, "category", mapping, errors)


def receipt_category_encode(spark: SparkSession, tables_dir: str, errors: str = "update") -> DataFrame:
    """Category codes of every labelled line; unseen values get new codes.
    The mapping with these is saved as ``receipt_category_extended``."""
    encoded, mapping = encode_categories(spark, tables_dir, errors)
    stores.save_mapping(mapping, output_dir(spark, "encoders"), "receipt_category_extended")
    return encoded.select("id", "category", "code")


EXTENDED_CTE = r"""
mx AS (SELECT coalesce(max(code), -1) AS m FROM idx),
unseen AS (SELECT DISTINCT category AS value FROM lines
           WHERE category IS NOT NULL AND category NOT IN (SELECT value FROM idx)),
ext AS (
  SELECT value, code FROM idx
  UNION ALL
  SELECT value, CAST((SELECT m FROM mx) + row_number() OVER (ORDER BY value) AS BIGINT) FROM unseen),
encoded AS (SELECT l.id, l.category, e.code FROM lines l JOIN ext e ON e.value = l.category)
"""

RECEIPT_CATEGORY_ENCODE_SQL = (
    "WITH " + LINES_CTE + "," + INDEX_CTE + "," + EXTENDED_CTE + " SELECT id, category, code FROM encoded"
)


def receipt_encode_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mapping table coding retailer and category values."""
    return enc.encode_columns(receipt_lines(spark, tables_dir), ["retailer", "category"])


RECEIPT_ENCODE_COLUMNS_SQL = "WITH " + LINES_CTE + r"""
, v AS (SELECT DISTINCT 'retailer' AS name, retailer AS value FROM lines WHERE retailer IS NOT NULL
        UNION SELECT DISTINCT 'category', category FROM lines WHERE category IS NOT NULL)
SELECT name, value, CAST(row_number() OVER (PARTITION BY name ORDER BY value) - 1 AS BIGINT) AS code FROM v
"""


def encoder_store_roundtrip(spark: SparkSession, tables_dir: str, name: str = "receipt_category") -> DataFrame:
    """Save the category index under ``name`` and load it back."""
    folder = output_dir(spark, "encoders")
    stores.save_mapping(category_index(spark, tables_dir), folder, name)
    return stores.load_mapping(spark, folder, name)


ENCODER_STORE_ROUNDTRIP_SQL = RECEIPT_CATEGORY_INDEX_SQL


# ------------------------------------------------------------ prefix code

def receipt_symbol_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character counts of the texts plus one per seed character."""
    return enc.symbol_counts(receipt_lines(spark, tables_dir), "product_text")


SEED_SYMBOLS_SQL = ", ".join("(" + "'" + s.replace("'", "''") + "'" + ")" for s in enc.SEED_SYMBOLS)

RECEIPT_SYMBOL_COUNTS_SQL = "WITH " + LINES_CTE + r"""
, s AS (SELECT unnest(regexp_extract_all(product_text, '(?s).')) AS symbol FROM lines
        UNION ALL SELECT * FROM (VALUES """ + SEED_SYMBOLS_SQL + r""") v(symbol))
SELECT symbol, count(*) AS n FROM s GROUP BY symbol
"""


def prefix_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enc.prefix_code_fit(receipt_symbol_counts(spark, tables_dir))


def receipt_prefix_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum-redundancy prefix code fitted on the receipt texts."""
    return prefix_code(spark, tables_dir)


def _codes(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    return enc.code_map(prefix_code(spark, tables_dir))


def receipt_encoded_width(spark: SparkSession, tables_dir: str, extra: int = 0) -> DataFrame:
    """Longest encoded text in bits, plus ``extra``."""
    codes = _codes(spark, tables_dir)
    return enc.encoded_width(receipt_lines(spark, tables_dir), "product_text", codes, extra)


def _features(spark: SparkSession, tables_dir: str, extra: int = 0, distinct: bool = False) -> DataFrame:
    """Prefix-code features of every line, or of each distinct text.  The
    distinct texts' bits are computed once and give the width as well."""
    codes = _codes(spark, tables_dir)
    lines = receipt_lines(spark, tables_dir)
    texts = cut_lineage(
        lines.select("product_text").distinct().withColumn("_bits", enc.code_bit_array(F.col("product_text"), codes))
    )
    longest = collect_bounded(texts.agg(F.max(F.size("_bits")).alias("w")), 1, "width")[0]["w"]
    width = int(longest or 0) + extra
    if distinct:
        return enc.prefix_features(texts.drop("_bits"), "product_text", codes, width)
    return enc.prefix_features(lines, "product_text", codes, width)


def receipt_prefix_features(spark: SparkSession, tables_dir: str, extra: int = 0) -> DataFrame:
    """Each text as a fixed-width vector of code bits padded with 9."""
    return _features(spark, tables_dir, extra).select("id", "product_text", "features")


def receipt_prefix_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write texts as pipe-joined codes, read them back and decode them."""
    codes = _codes(spark, tables_dir)
    lines = receipt_lines(spark, tables_dir)
    folder = output_dir(spark, "receipt_encoded")
    stores.write_encoded(
        lines.select("id", "product_text", enc.prefix_encode_stored(F.col("product_text"), codes).alias("stored")),
        folder,
    )
    back = stores.read_encoded(spark, folder)
    return back.select(
        "id", "product_text", "stored", enc.prefix_decode_stored(F.col("stored"), codes).alias("decoded")
    )


def receipt_hamming_pairs(spark: SparkSession, tables_dir: str, max_dist: float = 0.05) -> DataFrame:
    """Pairs of distinct texts whose code vectors differ in at most
    ``max_dist`` of their positions."""
    feats = _features(spark, tables_dir, distinct=True)
    return hamming_pairs(feats, "product_text", "features", "n_bits", max_dist)
