"""Find and mask personal data, with DataFrame functions only.

Mail addresses, IP addresses, card and phone numbers are found by pattern and
checked.  These seeds then teach the words that introduce such data: an
instance and the word before it are linked, words and instances score each
other in turn, and words that nearly always introduce one kind reveal further
identifiers of that kind that no pattern fits, such as a phone number without
its country code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import read_documents, stage

KINDS = ("email", "ip", "card", "phone")
# Each pattern finds the leftmost matches without overlap.  The guards in front
# (no match starts inside a run that was already tried, unless the last match
# ended there) and the possessive quantifiers change no match; they keep the
# time linear on long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must have for the pattern to be worth trying.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Other words that look like identifiers: six digits or more, or an at sign.
# They are candidates for the kinds that the words before them suggest.
CANDIDATE = r"(?<!\S)(?=\S*@|(?:[^\s0-9]*+[0-9]){6})\S++"
# So are groups of digits with single spaces between them, such as
# "(743) 555-3824", if they have as many digits together.
GROUP = r"\(?[0-9]++(?:[().-]{1,2}[0-9]++)*+(?![\p{L}\p{N}_@])"
GROUPS = rf"(?<!\S)(?=(?:[().\x20-]{{0,3}}[0-9]){{6}}){GROUP}(?:\)?\x20{GROUP})++"
SPAN = "array<struct<kind: string, start: int, stop: int, value: string, before: string>>"
# A word introduces a kind if it does so for this share of the different
# identifiers after it, and for this many.
CONFIDENT, SUPPORT, ROUNDS = 0.8, 5, 3


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    n = F.length(_digits(found))
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda x: F.coalesce(x.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(n.between(13, 19), _luhn(_digits(found))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def spans(text: Column, kind: str, pattern: str) -> Column:
    """Valid matches of ``pattern`` with their places in code points (the end
    is exclusive) and the word before, in lower case."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )

    def add(state: Column, piece: Column) -> Column:
        gap, found = piece["gap"], piece["found"]
        start = state["at"] + F.length(gap)
        span = F.struct(
            F.lit(kind).alias("kind"),
            start.alias("start"),
            (start + F.length(found)).alias("stop"),
            found.alias("value"),
            F.lower(F.regexp_extract(F.right(gap, F.lit(40)), r"(\S+)\s*$", 1)).alias("before"),
        )
        kept = F.when(found.isNotNull() & _valid(kind, found), F.concat(state["spans"], F.array(span)))
        return F.struct(
            (start + F.coalesce(F.length(found), F.lit(0))).alias("at"), kept.otherwise(state["spans"]).alias("spans")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(pieces, start, add, lambda state: state["spans"])


def base_spans(text: Column) -> Column:
    """Spans of all kinds that the patterns find, by kind and then start."""
    found = [
        F.when(text.contains(HINTS[kind]), spans(text, kind, PATTERNS[kind])).otherwise(F.array().cast(SPAN))
        for kind in KINDS
    ]
    return F.concat(*found)


def _apart(one: Column, others: Column) -> Column:
    return ~F.exists(others, lambda x: (x["start"] < one["stop"]) & (one["start"] < x["stop"]))


def introducing_words(occurrences: DataFrame) -> DataFrame:
    """(``before``, ``kind``): words that introduce a kind with confidence.

    ``occurrences`` has ``before``, ``value`` and ``kind`` (null for
    candidates).  A word's score for a kind is the mean belief in the
    different identifiers after it; a candidate's belief is the best score
    among the words before it."""
    links = stage(occurrences.where("before != ''").distinct(), "identifier-links")
    # A seed has a kind, so only the candidates' beliefs change.
    seeds = links.where("kind is not null").select("before", "value", "kind", F.lit(1.0).alias("belief"))
    candidates = links.where("kind is null").select("before", "value")
    sizes = links.groupBy("before").agg(F.countDistinct("value").alias("n"))
    believed = seeds
    for _ in range(ROUNDS):
        words = (
            believed.groupBy("before", "kind")
            .agg(F.sum("belief").alias("belief"), F.count_if(F.col("belief") == 1).alias("seeds"))
            .join(sizes, "before")
            .select("before", "kind", (F.col("belief") / F.col("n")).alias("score"), "seeds")
            .where((F.col("seeds") >= SUPPORT) & (F.col("score") >= CONFIDENT / 2))
        )
        words = stage(words, "introducing-words")
        beliefs = candidates.join(words, "before").groupBy("value", "kind").agg(F.max("score").alias("belief"))
        believed = seeds.unionByName(candidates.join(beliefs, "value"))
    best = words.where(F.col("score") >= CONFIDENT).groupBy("before")
    return best.agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def find(documents: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` with ``base`` and ``all_spans``, one row for each
    document.  Both are arrays of spans in the order of ``KINDS`` and then of
    their starts; the second has the discovered ones too.  A null text has no
    spans.  Kept columns of these names are replaced."""
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in keep if c not in ("base", "all_spans")]
    found = stage(
        documents.select(*kept, F.monotonically_increasing_id().alias("_row"), base_spans(text).alias("_base"),
                         spans(text, "", CANDIDATE).alias("_other"), spans(text, "", GROUPS).alias("_groups"))
        .withColumn("_groups", F.filter("_groups", lambda x: (F.length(_digits(x["value"])) >= 6) & _apart(x, F.col("_base"))))
        .withColumn("_other", F.filter("_other", lambda x: _apart(x, F.concat("_base", "_groups"))))
        .withColumn("_other", F.concat("_groups", "_other"))
        .drop("_groups"),
        "personal-data",
    )
    seeds = found.select(F.explode("_base").alias("x")).select("x.before", "x.value", "x.kind")
    others = found.select("_row", F.explode("_other").alias("x"))
    words = introducing_words(
        seeds.unionByName(others.select("x.before", "x.value", F.lit(None).cast("string").alias("kind")))
    )
    new = (
        others.withColumn("before", F.col("x.before"))
        .join(words, "before")
        .groupBy("_row")
        .agg(F.collect_list(F.struct("kind", "x.start", "x.stop", "x.value", "x.before")).alias("_new"))
    )
    rank = F.create_map(*[x for i, kind in enumerate(KINDS) for x in (F.lit(kind), F.lit(i))])
    ordered = F.transform(
        F.array_sort(
            F.transform(
                F.concat("_base", F.coalesce("_new", F.array().cast(SPAN))),
                lambda x: F.struct(rank[x["kind"]].alias("rank"), x["start"].alias("start"), x.alias("span")),
            )
        ),
        lambda x: x["span"],
    )
    joined = found.join(new, "_row", "left")
    return joined.select(*kept, F.col("_base").alias("base"), ordered.alias("all_spans"))


def masked(text: Column, found: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets;
    spans that overlap become one."""

    def add(state: Column, span: Column) -> Column:
        gap = F.struct(state["at"].alias("start"), span["start"].alias("stop"), span["kind"].alias("kind"))
        kept = F.when(span["start"] >= state["at"], F.concat(state["gaps"], F.array(gap))).otherwise(state["gaps"])
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), kept.alias("gaps"))

    by_start = F.array_sort(F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop"), x["kind"].alias("kind"))))
    empty = F.array().cast("array<struct<start: int, stop: int, kind: string>>")
    state = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), empty.alias("gaps")), add)
    pieces = F.transform(
        state["gaps"],
        lambda x: F.concat(F.substring(text, x["start"] + 1, x["stop"] - x["start"]), F.lit("<"), x["kind"], F.lit(">")),
    )
    rest = F.substring(text, state["at"] + 1, F.length(text))
    return F.when(F.size(found) == 0, text).otherwise(F.concat(F.array_join(pieces, ""), rest))


def mask(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data masked in ``text``; other columns, and
    null texts, stay as they are."""
    columns = documents.columns
    renamed = documents.select(*columns, F.struct(*columns).alias("_document"))
    found = find(renamed, "_document")
    text = F.when(F.col("_document.text").isNotNull(), masked(F.col("_document.text"), F.col("all_spans")))
    return found.select(*[text.alias(c) if c == "text" else F.col("_document")[c].alias(c) for c in columns])


def _count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find(read_documents(spark, tables_dir), "doc_id")
    return found.select(
        "doc_id",
        *[_count(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("all_spans")).alias("spans"),
    )
