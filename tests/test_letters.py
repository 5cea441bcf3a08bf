from __future__ import annotations

import itertools
import math
import re
import string

import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F

from tidepool.operators import text as tx
from tidepool.plans import letters as P

CASES = {
    "read_letters": (P.read_letters, P.READ_LETTERS_SQL),
    "split_letters": (P.split_letters, P.SPLIT_LETTERS_SQL),
    "letter_sentences": (P.letter_sentences, P.LETTER_SENTENCES_SQL),
    "letter_tokens": (P.letter_tokens, P.LETTER_TOKENS_SQL),
    "stopword_set": (P.stopword_set, P.STOPWORD_SET_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables = str(data_root / scale)
    assert_matches_sql(job(spark, tables), sql, tables)


# ---- a plain-Python version of the token rules, for the later steps ----

CONTRACTION = re.compile(r"^(.+?)(n't|'s|'re|'m|'ll|'ve|'d)$", re.S)
NUMBER = re.compile(r"^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)$", re.I)


def _py_filter(tokens, lemmas, stop):
    toks = [lemmas.get(t, t) for t in tokens]
    pairs = {f"{a} {b}" for a, b in tx.JOINED_PAIRS}
    out, i = [], 0
    while i < len(toks):
        if i + 1 < len(toks) and f"{toks[i]} {toks[i + 1]}" in pairs:
            out.append(f"{toks[i]}_{toks[i + 1]}")
            i += 2
        else:
            out.append(toks[i])
            i += 1
    return [t for t in out if t not in stop and not NUMBER.match(t) and len(t) > 3
            and not any(c in t for c in ",@-")]


def _py_phrases(sents, min_count=1, threshold=1.0):
    uni, bi = {}, {}
    for toks in sents:
        for t in toks:
            uni[t] = uni.get(t, 0) + 1
        for a, b in zip(toks, toks[1:]):
            bi[(a, b)] = bi.get((a, b), 0) + 1
    v = len(uni) + len(bi)
    return {k: (n - min_count) * v / (uni[k[0]] * uni[k[1]]) for k, n in bi.items()
            if n >= min_count and (n - min_count) * v / (uni[k[0]] * uni[k[1]]) > threshold}


def _py_apply(toks, phrases):
    out, i = [], 0
    while i < len(toks):
        if i + 1 < len(toks) and (toks[i], toks[i + 1]) in phrases:
            out.append(f"{toks[i]}_{toks[i + 1]}")
            i += 2
        else:
            out.append(toks[i])
            i += 1
    return out


@pytest.fixture(scope="module")
def python_corpus(spark, data_root):
    tables = str(data_root / "odd")
    tokens = P.letter_tokens(spark, tables).collect()
    lemmas = dict(tx.lemma_lookup(P.read_table(spark, tables, "lemmas")))
    stop = {r["word"] for r in P.stopword_set(spark, tables).collect()}
    filtered = {(r["file_id"], r["letter_no"], r["sent_no"]): _py_filter(list(r["tokens"]), lemmas, stop)
                for r in tokens}
    phrases = _py_phrases(filtered.values())
    applied = {k: _py_apply(v, phrases) for k, v in filtered.items()}
    letters = {(r["file_id"], r["letter_no"]) for r in P.split_letters(spark, tables).collect()}
    corpus = {k: [] for k in letters}
    for (f, l, s) in sorted(applied):
        corpus[(f, l)] += applied[(f, l, s)]
    return tables, filtered, phrases, applied, corpus


def test_filter_matches_python(spark, python_corpus):
    tables, filtered, *_ = python_corpus
    got = {(r["file_id"], r["letter_no"], r["sent_no"]): list(r["tokens"])
           for r in P.filter_letter_tokens(spark, tables).collect()}
    assert got == filtered


def test_phrases_match_python(spark, python_corpus):
    tables, _, phrases, applied, _ = python_corpus
    got = {(r["first"], r["second"]): r["score"] for r in P.letter_phrases_fit(spark, tables).collect()}
    assert got.keys() == phrases.keys()
    assert all(abs(got[k] - phrases[k]) < 1e-9 * max(1.0, phrases[k]) for k in got)
    rows = {(r["file_id"], r["letter_no"], r["sent_no"]): list(r["tokens"])
            for r in P.letter_phrases_apply(spark, tables).collect()}
    assert rows == applied


def test_corpus_counts_match_python(spark, python_corpus):
    tables, _, _, _, corpus = python_corpus
    got = {(r["file_id"], r["letter_no"]): list(r["tokens"]) for r in P.letter_corpus(spark, tables).collect()}
    assert got == corpus
    counts, docs = {}, {}
    for toks in corpus.values():
        for t in toks:
            counts[t] = counts.get(t, 0) + 1
        for t in set(toks):
            docs[t] = docs.get(t, 0) + 1
    vocab = {r["term"]: (r["term_id"], r["n"], r["doc_freq"]) for r in P.letter_vocabulary(spark, tables).collect()}
    ordered = sorted(counts, key=lambda t: t.encode("utf-8"))
    assert vocab == {t: (i, counts[t], docs[t]) for i, t in enumerate(ordered)}
    bow = P.letter_bag_of_words(spark, tables).groupBy("file_id", "letter_no").agg(F.sum("n").alias("s")).collect()
    assert {(r["file_id"], r["letter_no"]): r["s"] for r in bow} == {k: len(v) for k, v in corpus.items() if v}
    top = P.letter_top_terms(spark, tables, k=7).orderBy("rank").collect()
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:7]
    assert [(r["term"], r["n"]) for r in top] == want
    assert top[0]["weight"] == 1.0
    est = {r["measure"]: r["estimate"] for r in P.letter_term_count_approx(spark, tables).collect()}
    pairs = {(a, b) for v in corpus.values() for a, b in zip(v, v[1:])}
    assert abs(est["terms"] - len(counts)) <= 0.05 * len(counts)
    assert abs(est["pairs"] - len(pairs)) <= 0.05 * len(pairs)


def test_token_rules_by_hand(spark):
    # Made-up sentence with contractions, numbers and separators.
    df = spark.createDataFrame([(1, 1, 0, "we're sure it's 2.5 'quoted' don't 1e5 x-ray")],
                               "file_id long, letter_no int, sent_no int, sentence string")
    toks = tx.tokenize(df).collect()[0]["tokens"]
    assert toks == ["we", "'re", "sure", "it", "'s", "2", "5", "quoted", "do", "n't", "1e5", "x", "ray"]
    df2 = spark.createDataFrame([(1, 1, 0, ["free", "cash", "flow", "long", "term", "1e5", "infinity", "cost"])],
                                "file_id long, letter_no int, sent_no int, tokens array<string>")
    got = tx.filter_tokens(df2, [("cost", "costs")], []).collect()[0]["tokens"]
    assert got == ["free_cash", "flow", "long_term", "costs"]


def test_phrase_apply_is_greedy(spark):
    sents = spark.createDataFrame([(1, 1, 0, ["a", "b", "c", "d"]), (1, 1, 1, [])],
                                  "file_id long, letter_no int, sent_no int, tokens array<string>")
    phrases = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "first string, second string")
    got = {r["sent_no"]: list(r["tokens"]) for r in tx.apply_phrases(sents, phrases).collect()}
    assert got == {0: ["a_b", "c_d"], 1: []}


def test_phrases_that_overlap_or_repeat(spark):
    sents = spark.createDataFrame([(1, 1, 0, list("aaaab")), (1, 1, 1, list("xaby")), (1, 2, 0, list("xy"))],
                                  "file_id long, letter_no int, sent_no int, tokens array<string>")
    phrases = spark.createDataFrame([("a", "a"), ("a", "b")], "first string, second string")
    got = {tuple(r[:3]): list(r["tokens"]) for r in tx.apply_phrases(sents, phrases).collect()}
    assert got == {(1, 1, 0): ["a_a", "a_a", "b"], (1, 1, 1): ["x", "a_b", "y"], (1, 2, 0): ["x", "y"]}


def test_work_on_few_large_files_uses_all_cores(spark, data_root):
    tables, cores = str(data_root / "sf0.001"), spark.sparkContext.defaultParallelism
    _letters, sents = P._filtered(spark, tables)
    assert sents.rdd.getNumPartitions() >= cores
    assert P._fit(P.corpus_frame(spark, tables), 2, 1).vectors.rdd.getNumPartitions() >= cores


def windows_of(tokens, window):
    """All windows of a document, as sets; a shorter one is a window itself."""
    return [set(tokens[i:i + window]) for i in range(max(1, len(tokens) - window + 1))] if tokens else []


def test_fixed_topics_keep_their_laws(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = P.letter_topics_fixed(spark, tables).toPandas()
    letters, terms = rows[rows["kind"] == "letter"], rows[rows["kind"] == "term"]
    docs = P.corpus_frame(spark, tables).where("size(tokens) > 0")
    sums = letters.groupby(["file_id", "letter_no"])["weight"].agg(["sum", "size"])
    assert len(sums) == docs.count() and (sums["sum"] - 1).abs().max() < 1e-6 and (sums["size"] == P.TOPICS).all()
    assert rows["weight"].between(0, 1).all() and letters["term"].isna().all() and terms["file_id"].isna().all()
    for _, topic in terms.sort_values("rank").groupby("topic"):
        assert list(topic["rank"]) == list(range(1, 21)) and topic["term"].is_unique
        assert topic["weight"].is_monotonic_decreasing and topic["weight"].sum() <= 1
