"""Letters jobs: from stored letter files to token lists, phrases, term
counts and topic models.

Each job takes ``(spark, tables_dir)``.  The ``*_SQL`` constants state
the results of the first steps in plain SQL over the tables; the later
steps are checked against a plain-Python version of the same rules.
"""

from __future__ import annotations

import string
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import text as tx
from tidepool.operators import topics as tp
from tidepool.operators.joins import collect_bounded
from tidepool.session import cut_lineage, output_dir, spread
from tidepool.sources.tables import read_table

STOPWORD_LIMIT = 1_000_000
TOPICS = 8
TOPIC_COUNTS = list(range(3, 12))
LDA_ITERATIONS = 20
SWEEP_ITERATIONS = 20
RELEVANCE_WEIGHT = 0.6


def read_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter files with empty lines dropped and the rest joined."""
    return tx.read_letters(read_table(spark, tables_dir, "letter_files"))


def split_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters of each file, split on the salutation."""
    return tx.split_letters(read_letters(spark, tables_dir))


def letter_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased sentences of every letter."""
    return tx.sentences(split_letters(spark, tables_dir))


def letter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of every sentence, contractions split."""
    return tx.tokenize(letter_sentences(spark, tables_dir))


def stopword_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop words: the listed words plus punctuation, digits and letters."""
    return tx.stopword_set(read_table(spark, tables_dir, "stopword_list"))


def _stop_words(spark: SparkSession, tables_dir: str) -> list[str]:
    rows = collect_bounded(stopword_set(spark, tables_dir), STOPWORD_LIMIT, "stop words")
    return [r["word"] for r in rows]


def _filter(spark: SparkSession, tables_dir: str, tokens: DataFrame) -> DataFrame:
    lemmas = tx.lemma_lookup(read_table(spark, tables_dir, "lemmas"))
    return tx.filter_tokens(tokens, lemmas, _stop_words(spark, tables_dir))


def filter_letter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens lemmatised, listed pairs joined, stop words and short tokens
    removed."""
    return _filter(spark, tables_dir, letter_tokens(spark, tables_dir))


def _filtered(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The letters, and their filtered sentences (checkpointed)."""
    files = spread(read_table(spark, tables_dir, "letter_files"))
    letters = tx.split_letters(tx.read_letters(files))
    return letters, cut_lineage(_filter(spark, tables_dir, tx.tokenize(tx.sentences(letters))))


def letter_phrases_fit(spark: SparkSession, tables_dir: str, min_count: int = 1, threshold: float = 1.0) -> DataFrame:
    """Two-word phrases learned from the filtered sentences."""
    _letters, sents = _filtered(spark, tables_dir)
    return tx.fit_phrases(sents, min_count, threshold)


def letter_phrases_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered sentences with learned phrases joined into single tokens."""
    _letters, sents = _filtered(spark, tables_dir)
    return tx.apply_phrases(sents, tx.fit_phrases(sents))


def corpus_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ordered token list per letter (checkpointed: counts and topic
    models read it many times)."""
    letters, sents = _filtered(spark, tables_dir)
    return cut_lineage(tx.corpus(tx.apply_phrases(sents, tx.fit_phrases(sents)), letters))


def letter_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole text preparation job: writes the token list of every letter
    (replacing earlier output) and returns the written table."""
    path = output_dir(spark, "letter_corpus")
    corpus_frame(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def letter_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus term with id, count and document frequency."""
    return tx.vocabulary(corpus_frame(spark, tables_dir))


def letter_bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts of each letter against the vocabulary."""
    docs = corpus_frame(spark, tables_dir)
    return tx.bag_of_words(docs, tx.vocabulary(docs))


def letter_top_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent corpus terms with weights (word-cloud data)."""
    return tx.top_terms(corpus_frame(spark, tables_dir), k)


def letter_term_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct terms and distinct adjacent pairs."""
    return tx.distinct_estimates(corpus_frame(spark, tables_dir))


def _fit(docs: DataFrame, k: int, iterations: int) -> tp.TopicFit:
    vectorizer, vectors = tp.vectorize(docs)
    return tp.fit_topics(spread(vectors), vectorizer, k, iterations=iterations)


def topic_rows(fit: tp.TopicFit, kinds: tuple[str, str]) -> DataFrame:
    """Letter mixtures and top terms of a model in one table; ``kind`` tells
    them apart."""
    mixtures, terms = tp.letter_mixtures(fit), tp.topic_terms(fit)
    empty = {"file_id": "bigint", "letter_no": "int", "rank": "int", "term": "string"}

    def shaped(rows: DataFrame, kind: str) -> DataFrame:
        missing = {c: F.lit(None).cast(t) for c, t in empty.items() if c not in rows.columns}
        rows = rows.withColumns({**missing, "kind": F.lit(kind)})
        return rows.select("kind", "topic", "file_id", "letter_no", "rank", "term", "weight")

    return shaped(mixtures, kinds[0]).unionByName(shaped(terms, kinds[1]))


def letter_topics(spark: SparkSession, tables_dir: str, k: int = TOPICS) -> DataFrame:
    """Topic model with k topics: one row per (letter, topic) with the
    letter's weight, and one per (topic, term) for each topic's top terms."""
    return topic_rows(_fit(corpus_frame(spark, tables_dir), k, LDA_ITERATIONS), ("mixture", "term"))


def letter_topics_fixed(spark: SparkSession, tables_dir: str, k: int = TOPICS) -> DataFrame:
    """Topic model over the letters that have tokens: their mixtures (kind
    'letter'), and each topic's 20 most probable terms (kind 'term')."""
    docs = corpus_frame(spark, tables_dir).where(F.size("tokens") > 0)
    if docs.isEmpty():
        return spark.createDataFrame([], "kind string, topic int, file_id bigint, letter_no int, rank int, term string, weight double")
    return topic_rows(_fit(docs, k, LDA_ITERATIONS), ("letter", "term"))


def topic_coherence(spark: SparkSession, tables_dir: str, k: int = TOPICS) -> DataFrame:
    """c_v coherence of each topic of a k-topic model."""
    docs = corpus_frame(spark, tables_dir)
    fit = _fit(docs, k, LDA_ITERATIONS)
    return tp.coherence(docs, tp.topic_terms(fit)).select("topic", "coherence")


def topic_list_coherence(docs: DataFrame, topics: DataFrame) -> DataFrame:
    """Coherence of given word lists (``topic``, ``term``) over the token
    lists ``docs``, and its mean over all of them."""
    mean = F.avg("coherence").over(Window.partitionBy())
    return tp.coherence(docs, topics).withColumn("mean_coherence", mean)


def sweep_topic_counts(
    docs: DataFrame, ks: list[int] = TOPIC_COUNTS, iterations: int = SWEEP_ITERATIONS, parallel: int = 3
) -> tuple[DataFrame, tp.TopicFit]:
    """Fit one model per k, score each by mean coherence; the best k wins
    (the largest on a tie).  Returns the scores and the best fit.

    The fits are independent, so up to ``parallel`` of them run as
    concurrent Spark jobs; each fit alone leaves most cores idle."""
    vectorizer, vectors = tp.vectorize(docs)
    vectors = spread(vectors)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(ks)))) as pool:
        fits = dict(zip(ks, pool.map(lambda k: tp.fit_topics(vectors, vectorizer, k, iterations=iterations), ks), strict=True))
    # One pass over the letters, on all cores, counts the windows for the topics of all models.
    labelled = [tp.topic_terms(fit).select((F.col("topic") + 1000 * k).alias("topic"), "term") for k, fit in fits.items()]
    scores = tp.coherence(spread(docs), reduce(DataFrame.unionByName, labelled))
    means = scores.groupBy(F.expr("topic div 1000").cast("int").alias("k")).agg(F.avg("coherence").alias("coherence"))
    held = {r["k"]: r["coherence"] for r in collect_bounded(means, len(ks), "topic counts")}
    best = max(held, key=lambda k: (held[k], k))
    table = docs.sparkSession.createDataFrame([(k, c, k == best) for k, c in held.items()], "k int, coherence double, selected boolean")
    return table, fits[best]


def topic_count_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coherence of models with 3 to 11 topics, the best one marked."""
    table, _best = sweep_topic_counts(corpus_frame(spark, tables_dir))
    return table


def topic_summary(spark: SparkSession, tables_dir: str, k: int = TOPICS, lam: float = RELEVANCE_WEIGHT) -> DataFrame:
    """Per topic: share of all tokens and the most relevant terms."""
    docs = corpus_frame(spark, tables_dir)
    return tp.summary(_fit(docs, k, LDA_ITERATIONS), docs, lam)


def letter_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole letters job: prepare the corpus, count terms, choose the
    topic count by coherence, and write the corpus, vocabulary, topic
    scores, topic terms and summaries.  Returns the written summary."""
    docs = corpus_frame(spark, tables_dir)
    docs.write.mode("overwrite").parquet(output_dir(spark, "letter_corpus"))
    tx.vocabulary(docs).write.mode("overwrite").parquet(output_dir(spark, "letter_vocabulary"))
    scores, best = sweep_topic_counts(docs)
    scores.write.mode("overwrite").parquet(output_dir(spark, "letter_topic_scores"))
    tp.topic_terms(best).write.mode("overwrite").parquet(output_dir(spark, "letter_topic_terms"))
    path = output_dir(spark, "letter_topic_summary")
    tp.summary(best, docs, RELEVANCE_WEIGHT).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


READ_CTE = f"""
docs AS (
  SELECT file_id,
         array_to_string(list_filter(list_transform(regexp_split_to_array(text, '\\r\\n|\\r|\\n'),
                                                    lambda l: {_strip('l')}), lambda l: l <> ''), ' ') AS text
  FROM letter_files)
"""

READ_LETTERS_SQL = "WITH " + READ_CTE + " SELECT file_id, text FROM docs"

SPLIT_CTE = READ_CTE + f""",
pieces AS (
  SELECT file_id, list_filter(list_transform(string_split(text, 'To our fellow owners:')[2:],
                    lambda p: {_strip("replace(p, 'Attachment: see appendix', '')")}), lambda p: p <> '') AS ps
  FROM docs),
letters AS (
  SELECT file_id, CAST(unnest(range(1, len(ps) + 1)) AS INTEGER) AS letter_no, unnest(ps) AS text FROM pieces)
"""

SPLIT_LETTERS_SQL = "WITH " + SPLIT_CTE + " SELECT file_id, letter_no, text FROM letters"

SENTENCES_CTE = SPLIT_CTE + f""",
sp AS (
  SELECT file_id, letter_no,
         list_filter(list_transform(string_split(regexp_replace(lower(text), '([.!?]){_WS}+', '\\1' || chr(1), 'g'), chr(1)),
                                    lambda s: {_strip('s')}), lambda s: s <> '') AS ss
  FROM letters),
sents AS (
  SELECT file_id, letter_no, CAST(unnest(range(len(ss))) AS INTEGER) AS sent_no, unnest(ss) AS sentence FROM sp)
"""

LETTER_SENTENCES_SQL = "WITH " + SENTENCES_CTE + " SELECT file_id, letter_no, sent_no, sentence FROM sents"

LETTER_TOKENS_SQL = "WITH " + SENTENCES_CTE + r"""
, w AS (
  SELECT file_id, letter_no, sent_no,
         list_filter(list_transform(regexp_extract_all(sentence, '[\p{L}\p{N}'']+'),
                                    lambda x: regexp_replace(x, '^''+|''+$', '', 'g')), lambda x: x <> '') AS ws
  FROM sents)
SELECT file_id, letter_no, sent_no,
       flatten(list_transform(ws, lambda x:
         CASE WHEN regexp_matches(x, '^(.+?)(n''t|''s|''re|''m|''ll|''ve|''d)$')
              THEN [regexp_extract(x, '^(.+?)(n''t|''s|''re|''m|''ll|''ve|''d)$', 1),
                    regexp_extract(x, '^(.+?)(n''t|''s|''re|''m|''ll|''ve|''d)$', 2)]
              ELSE [x] END)) AS tokens
FROM w
"""

_SINGLES = ", ".join(
    "('" + c.replace("'", "''") + "')"
    for c in list(string.punctuation) + list(string.digits) + list(string.ascii_lowercase)
)

STOPWORD_SET_SQL = f"""
SELECT DISTINCT word FROM (
  SELECT lower({_strip('word')}) AS word FROM stopword_list
  UNION ALL SELECT * FROM (VALUES {_SINGLES}) v(word))
WHERE word <> ''
"""
