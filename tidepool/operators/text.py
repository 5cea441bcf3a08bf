"""Letters to token lists: reading, splitting on a salutation, sentences,
word tokens, lemmas, fixed word pairs, stop-word filtering, learned
two-word phrases, and the counts built on top (vocabulary, bags of words,
top terms, distinct-count estimates).

Per-document steps are higher-order functions over arrays, so a document
is processed inside one task without a shuffle.  Lookup tables (lemmas,
stop words) become literal maps and arrays after a size check.  Phrase
learning and application, which depend on the whole corpus, are
aggregations and a join with the learned pair table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import lower_strip, ustrip
from tidepool.operators.joins import collect_bounded
from tidepool.operators.ordering import dense_codes
from tidepool.session import cut_lineage

# Salutation that starts every letter, and boilerplate deleted from letters.
LETTER_MARKER = "To our fellow owners:"
LETTER_BOILERPLATE = ["Attachment: see appendix"]

# Word pairs joined into one token before stop words are removed.
JOINED_PAIRS = [
    ("long", "term"), ("free", "cash"), ("cash", "flow"), ("unit", "economics"),
    ("operating", "income"), ("balance", "sheet"), ("fixed", "cost"), ("customer", "trust"),
]

# Endings split off a word as their own token ("don't" -> "do", "n't").
CONTRACTION = r"^(.+?)(n't|'s|'re|'m|'ll|'ve|'d)$"
WORD = r"[\p{L}\p{Nd}']+"
# A token that reads as a number: integer, decimal, exponent, nan, inf.
NUMBER = r"(?i)^[+-]?((\p{Nd}+\.?\p{Nd}*|\.\p{Nd}+)(e[+-]?\p{Nd}+)?|nan|inf|infinity)$"
MIN_TOKEN_LENGTH = 4
TOKEN_SEPARATORS = [",", "@", "-"]
LOOKUP_LIMIT = 1_000_000

DOC_KEY = ["file_id", "letter_no"]
SENT_KEY = ["file_id", "letter_no", "sent_no"]


def _quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def read_letters(files: DataFrame) -> DataFrame:
    """``(file_id, text)``: non-empty lines, stripped, joined by a space."""
    lines = F.split(F.col("text"), r"\r\n|\r|\n", -1)
    kept = F.filter(F.transform(lines, ustrip), lambda s: s != "")
    return files.select("file_id", F.array_join(kept, " ").alias("text"))


def split_letters(
    docs: DataFrame, marker: str = LETTER_MARKER, remove: list[str] = LETTER_BOILERPLATE
) -> DataFrame:
    """``(file_id, letter_no, text)``: pieces after each marker, with the
    boilerplate deleted and empty pieces dropped; numbered from 1."""
    pieces = F.split(F.col("text"), _quote(marker), -1)
    after = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def clean(p: Column) -> Column:
        for phrase in remove:
            p = F.replace(p, F.lit(phrase), F.lit(""))
        return ustrip(p)

    kept = F.filter(F.transform(after, clean), lambda p: p != "")
    return docs.select("file_id", F.posexplode(kept).alias("letter_no", "text")).select(
        "file_id", (F.col("letter_no") + 1).cast("int").alias("letter_no"), "text"
    )


def sentences(letters: DataFrame) -> DataFrame:
    """``(file_id, letter_no, sent_no, sentence)``: lower-cased text split
    after '.', '!' or '?' followed by white space; numbered from 0."""
    parts = F.split(F.lower(F.col("text")), r"(?<=[.!?])(?U)\s+", -1)
    kept = F.filter(F.transform(parts, ustrip), lambda s: s != "")
    return letters.select(*DOC_KEY, F.posexplode(kept).alias("sent_no", "sentence")).select(
        *DOC_KEY, F.col("sent_no").cast("int").alias("sent_no"), "sentence"
    )


def word_tokens(text: Column) -> Column:
    """Words of letters, digits and apostrophes (outer apostrophes
    removed), with contraction endings split off."""
    # Few words have an apostrophe; only these need the patterns.
    words = F.transform(
        F.regexp_extract_all(text, F.lit(WORD), 0),
        lambda w: F.when(w.contains("'"), F.regexp_replace(w, "^'+|'+$", "")).otherwise(w),
    )
    words = F.filter(words, lambda w: w != "")
    return F.flatten(
        F.transform(
            words,
            lambda w: F.when(
                w.contains("'") & w.rlike(CONTRACTION),
                F.array(F.regexp_extract(w, CONTRACTION, 1), F.regexp_extract(w, CONTRACTION, 2)),
            ).otherwise(F.array(w)),
        )
    )


def tokenize(sents: DataFrame) -> DataFrame:
    return sents.select(*SENT_KEY, word_tokens(F.col("sentence")).alias("tokens"))


def stopword_set(stopwords: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct stop words: the list's words lower-cased and stripped, the
    ASCII punctuation characters, digits and letters, and ``extra``."""
    listed = stopwords.select(lower_strip("word").alias("word")).where(F.col("word") != "")
    singles = list(string.punctuation) + list(string.digits) + list(string.ascii_lowercase) + list(extra or [])
    fixed = stopwords.sparkSession.createDataFrame([(w,) for w in singles], "word string")
    return listed.unionByName(fixed).distinct()


def _literal_map(pairs: list[tuple[str, str]]) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    keys = [k for k, _ in pairs]
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(v) for _, v in pairs]))


def lemma_lookup(lemmas: DataFrame) -> list[tuple[str, str]]:
    rows = collect_bounded(lemmas.select("token", "lemma").orderBy("token"), LOOKUP_LIMIT, "lemma table")
    seen: dict[str, str] = {}
    for r in rows:
        seen.setdefault(r["token"], r["lemma"])
    return sorted(seen.items())


def merge_pairs(tokens: Column, pairs: list[tuple[str, str]]) -> Column:
    """Left to right, join each listed adjacent pair with '_' (both words
    consumed)."""
    if not pairs:
        return tokens
    joined = F.array(*[F.lit(f"{a} {b}") for a, b in pairs])
    n = F.size(tokens)
    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit(False).alias("skip"))

    def step(acc: Column, i: Column) -> Column:
        tok = F.element_at(tokens, i)
        nxt = F.when(i < n, F.element_at(tokens, i + 1))
        hit = F.coalesce(F.array_contains(joined, F.concat(tok, F.lit(" "), nxt)), F.lit(False))
        return F.when(acc["skip"], F.struct(acc["out"].alias("out"), F.lit(False).alias("skip"))).otherwise(
            F.when(
                hit,
                F.struct(F.array_append(acc["out"], F.concat(tok, F.lit("_"), nxt)).alias("out"), F.lit(True).alias("skip")),
            ).otherwise(F.struct(F.array_append(acc["out"], tok).alias("out"), F.lit(False).alias("skip")))
        )

    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    merged = F.aggregate(positions, start, step, lambda acc: acc["out"])
    firsts = F.array(*[F.lit(a) for a in sorted({a for a, _ in pairs})])
    return F.when(F.arrays_overlap(tokens, firsts), merged).otherwise(tokens)


def keep_token(t: Column, stop_words: list[str]) -> Column:
    """Cheap tests first; the stop-word test is an ``isin`` over a literal
    list, which the optimizer turns into a hash-set lookup."""
    sep = F.lit(False)
    for s in TOKEN_SEPARATORS:
        sep = sep | t.contains(s)
    keep = (F.length(t) >= MIN_TOKEN_LENGTH) & ~sep
    # Shorter stop words cannot match a token that passed the length test.
    long_stops = sorted({w for w in stop_words if len(w) >= MIN_TOKEN_LENGTH})
    if long_stops:
        keep = keep & ~t.isin(*long_stops)
    return keep & ~t.rlike(NUMBER)


def filter_tokens(
    tokens: DataFrame, lemmas: list[tuple[str, str]], stop_words: list[str],
    pairs: list[tuple[str, str]] = JOINED_PAIRS,
) -> DataFrame:
    """Lemmatise, join listed pairs, then keep tokens that are not stop
    words or numbers, have at least 4 characters and no separator."""
    lemma_map = _literal_map(lemmas)
    lemmatised = F.transform(F.col("tokens"), lambda t: F.coalesce(F.try_element_at(lemma_map, t), t))
    # The pair scan reads the lemmatised list once per position, so it is
    # computed into its own column first rather than inlined into the scan.
    staged = tokens.select(*SENT_KEY, lemmatised.alias("_lemmas"))
    merged = merge_pairs(F.col("_lemmas"), pairs)
    return staged.select(*SENT_KEY, F.filter(merged, lambda t: keep_token(t, stop_words)).alias("tokens"))


def adjacent_pairs(tokens: Column) -> Column:
    """Array of (first, second) structs of adjacent tokens."""
    n = F.size(tokens)
    return F.when(n > 1, F.arrays_zip(F.slice(tokens, 1, n - 1).alias("first"), F.slice(tokens, 2, n - 1).alias("second"))).otherwise(
        F.array().cast("array<struct<first:string,second:string>>")
    )


def fit_phrases(sents: DataFrame, min_count: int = 1, threshold: float = 1.0) -> DataFrame:
    """``(first, second, n_ab, score)`` of adjacent pairs with
    ``n_ab >= min_count`` and ``(n_ab - min_count) * V / (n_a * n_b) >
    threshold``; V = distinct tokens plus distinct pairs."""
    uni = sents.select(F.explode("tokens").alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("n"))
    bi = (
        sents.select(F.inline(adjacent_pairs(F.col("tokens"))))
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("n_ab"))
    )
    uni, bi = cut_lineage(uni), cut_lineage(bi)
    n_uni, n_bi = uni.count(), bi.count()
    vocab = n_uni + n_bi
    a = uni.select(F.col("t").alias("first"), F.col("n").alias("n_a"))
    b = uni.select(F.col("t").alias("second"), F.col("n").alias("n_b"))
    scored = bi.where(F.col("n_ab") >= min_count).join(a, "first").join(b, "second")
    score = (F.col("n_ab") - F.lit(min_count)).cast("double") * F.lit(float(vocab)) / (F.col("n_a") * F.col("n_b"))
    return scored.select("first", "second", "n_ab", score.alias("score")).where(F.col("score") > threshold)


def apply_phrases(sents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Rewrite each sentence so that learned pairs become 'first_second',
    greedily left to right without overlap.

    A join of the adjacent pairs with the phrase table finds where phrases
    start; only these places are grouped and joined to their sentence."""
    pairs = sents.select(*SENT_KEY, F.posexplode(adjacent_pairs(F.col("tokens"))).alias("i", "pair"))
    pairs = pairs.select(*SENT_KEY, "i", "pair.first", "pair.second")
    found = pairs.join(phrases.select("first", "second"), ["first", "second"])
    found = found.groupBy(*SENT_KEY).agg(F.sort_array(F.collect_list("i")).alias("starts"))

    def take(taken: Column, i: Column) -> Column:
        return F.when(F.array_contains(taken, i - 1), taken).otherwise(F.array_append(taken, i))

    found = found.select(*SENT_KEY, F.aggregate("starts", F.array().cast("array<int>"), take).alias("starts"))
    tokens, starts = F.col("tokens"), F.col("starts")

    def joined(token: Column, i: Column) -> Column:
        both = F.concat(token, F.lit("_"), F.get(tokens, i + 1))
        return F.when(F.array_contains(starts, i), both).when(~F.array_contains(starts, i - 1), token)

    rewritten = F.when(starts.isNull(), tokens).otherwise(F.array_compact(F.transform(tokens, joined)))
    return sents.join(found, SENT_KEY, "left").select(*SENT_KEY, rewritten.alias("tokens"))


def corpus(sents: DataFrame, letters: DataFrame) -> DataFrame:
    """``(file_id, letter_no, tokens)``: sentences concatenated in order,
    one row per letter (an empty list when it has no tokens)."""
    per_letter = sents.groupBy(*DOC_KEY).agg(
        F.flatten(
            F.transform(F.sort_array(F.collect_list(F.struct("sent_no", "tokens"))), lambda s: s["tokens"])
        ).alias("tokens")
    )
    return letters.select(*DOC_KEY).join(per_letter, DOC_KEY, "left").select(
        *DOC_KEY, F.coalesce(F.col("tokens"), F.array().cast("array<string>")).alias("tokens")
    )


def term_counts(docs: DataFrame) -> DataFrame:
    """``(term, n, doc_freq)`` over the documents' token lists."""
    per_doc = docs.select(*DOC_KEY, F.explode("tokens").alias("term")).groupBy(*DOC_KEY, "term").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_doc.groupBy("term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("doc_freq"))


def vocabulary(docs: DataFrame) -> DataFrame:
    """``(term_id, term, n, doc_freq)``; ids in ascending term order."""
    counts = term_counts(docs)
    ids = dense_codes(counts.select("term"), "term", "term_id")
    return counts.join(ids, "term").select("term_id", "term", F.col("n").cast("bigint"), F.col("doc_freq").cast("bigint"))


def bag_of_words(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(file_id, letter_no, term_id, n)`` for every term in a letter."""
    counts = docs.select(*DOC_KEY, F.explode("tokens").alias("term")).groupBy(*DOC_KEY, "term").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.join(vocab.select("term", "term_id"), "term").select(*DOC_KEY, "term_id", "n")


def top_terms(docs: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, term, n, weight)``: the k most frequent terms (ties by
    term), weight relative to the most frequent."""
    counts = docs.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rows = collect_bounded(counts.orderBy(F.desc("n"), F.asc("term")).limit(k), k, "top terms")
    top_n = rows[0]["n"] if rows else 1
    out = [(i + 1, r["term"], r["n"], r["n"] / top_n) for i, r in enumerate(rows)]
    return docs.sparkSession.createDataFrame(out, "rank int, term string, n bigint, weight double")


def distinct_estimates(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms and distinct adjacent term pairs (HyperLogLog
    sketches merged across partitions; relative error about ``rsd``)."""
    terms = docs.select(F.explode("tokens").alias("v")).agg(F.approx_count_distinct("v", rsd).alias("estimate"))
    pairs = docs.select(F.inline(adjacent_pairs(F.col("tokens")))).select(
        F.concat_ws("\u0001", "first", "second").alias("v")
    ).agg(F.approx_count_distinct("v", rsd).alias("estimate"))
    return terms.select(F.lit("terms").alias("measure"), F.col("estimate").cast("bigint")).unionByName(
        pairs.select(F.lit("pairs").alias("measure"), F.col("estimate").cast("bigint"))
    )
