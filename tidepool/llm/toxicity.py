"""Toxicity scores from gradient-boosted trees over dense features.

The features are rates of insulting words (a lexicon learned from labelled
texts), how near they stand to a second-person pronoun, capitals, punctuation
and disguised spellings.  Isotonic regression on labelled texts that the trees
did not see turns the trees' margin into a probability.
"""

from __future__ import annotations

import math
import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import read_documents, stage

# The model is fitted on about this many labelled texts at most, drawn by a
# hash of their ids.
MAX_LABELLED = 20_000
# Texts with at least this score count as toxic.
REJECT = 0.3
# A lexicon word occurs in this many toxic texts at least, and this many times
# as often in toxic texts as in others.
LEAST_TEXTS, LEAST_RATIO, MAX_WORDS = 5, 3.0, 300

WORD = re.compile(r"[^\W\d_]+")
# A word with digits or signs between its letters, such as "w0rd" or "w.o.r.d".
DISGUISED = re.compile(r"(?<!\S)[^\W\d_]+[0-9@$!*._|-]+[^\W\d_][^\s]*")
PLAIN = str.maketrans("013457@$!|", "oieastasil", "*._-")
# Second-person pronouns of the four languages most often seen.
YOU = frozenset("you your yours yourself du dich dir dein deine ihr tu te toi ton ta tes vous votre tú ti tus usted vosotros".split())
NEAR = 4
_CAPITAL = np.array([chr(i).isupper() for i in range(sys.maxunicode + 1)])


def capitals(text: str) -> int:
    """Number of capital letters in ``text``."""
    return int(np.count_nonzero(_CAPITAL[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]))


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """Dense features of one text; all are zero for an empty one."""
    words = WORD.findall(text.lower())
    total = max(1, len(words))
    hits = [i for i, word in enumerate(words) if word in lexicon]
    addressed = sum(any(w in YOU for w in words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    disguised = DISGUISED.findall(text)
    hidden = sum((WORD.findall(x.lower().translate(PLAIN)) or [""])[0] in lexicon for x in disguised)
    weights = [lexicon[words[i]] for i in hits]
    chars = max(1, len(text))
    return [
        len(hits) / total,
        float(min(len(hits), 50)),
        float(len({words[i] for i in hits})),
        sum(weights) / total,
        max(weights, default=0.0),
        addressed / total,
        capitals(text) / chars,
        (text.count("!") + text.count("?")) / chars,
        len(disguised) / total,
        float(hidden),
        math.log1p(len(words)),
    ]


def feature_column(text: Column, lexicon: dict[str, float]) -> Column:
    @F.arrow_udf("array<double>")
    def rows(texts: pa.Array) -> pa.Array:
        return pa.array([features(x.as_py() or "", lexicon) for x in texts], pa.list_(pa.float64()))

    return rows(text)


@dataclass
class Model:
    """A fitted scorer.  ``trees`` is None if the labels had one class only;
    then every text gets ``share``, the share of toxic labels."""

    lexicon: dict[str, float]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame, column: str = "toxicity") -> DataFrame:
        """``documents`` with the score of ``text`` (0 to 1) in ``column``,
        which is replaced if there is one.  Null texts count as empty."""
        if self.trees is None:
            return documents.withColumn(column, F.lit(self.share))
        named = [c for c in documents.columns if c != column]
        rows = documents.select(*named, array_to_vector(feature_column(F.col("text"), self.lexicon)).alias("_features"))
        margin = vector_to_array("_raw")[1]
        rows = self.trees.transform(rows).select(*named, margin.alias("_margin"))
        rows = self.calibration.transform(rows)
        return rows.select(*named, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_score")).alias(column))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words typical of toxic texts, with the logarithm of how much more often
    toxic texts have them: ``MAX_WORDS`` at most."""
    toxic, all_rows = labelled.agg(F.sum("toxic"), F.count("*")).first()
    words = labelled.select(
        "toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word")
    )
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    ratio = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("n") - F.col("bad") + 0.5) / (all_rows - toxic + 1))
    best = (
        counts.where((F.col("bad") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
        .select("word", F.log(ratio).alias("weight"), (F.log(ratio) * F.col("bad")).alias("gain"))
        .orderBy(F.desc("gain"), "word")
        .limit(MAX_WORDS)
    )
    return {r.word: r.weight for r in best.collect()}


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Fit on the ``text`` of documents that ``labels`` marks (``doc_id``,
    ``toxic`` 0 or 1).  Rows with a null in any of these are left out."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
    share = min(1.0, max_labelled / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    texts = documents.where("text is not null").select("doc_id", "text")
    labelled = stage(texts.where(drawn).join(known.where(drawn), "doc_id"), "labelled")
    classes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    rate = classes.get(1, 0) / max(1, sum(classes.values()))
    if len(classes) < 2:
        return Model({}, rate)
    lexicon = learn_lexicon(labelled)
    rows = stage(
        labelled.select(
            F.col("toxic").cast("double").alias("_label"),
            feature_column(F.col("text"), lexicon).alias("_values"),
            (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)) == 0).alias("_aside"),
        ),
        "labelled-features",
    ).withColumn("_features", array_to_vector("_values"))
    aside = rows.where("_aside")
    grown = rows.where("not _aside")
    if grown.select("_label").distinct().count() < 2 or aside.isEmpty():
        grown = aside = rows
    trees = GBTClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_class",
        maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=10, seed=7,
    ).fit(grown)
    trees.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    margins = trees.transform(aside).select("_label", vector_to_array("_raw")[1].alias("_margin"))
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="_label", predictionCol="_score").fit(margins)
    return Model(lexicon, rate, trees, calibration)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document, from labels outside the held-out quarter."""
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    documents = read_documents(spark, tables_dir)
    model = fit(documents, spark.read.parquet(f"{tables_dir}/labels.parquet").where(part != 2))
    return model.score(documents, "score").select(
        "doc_id",
        F.coalesce(part == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= REJECT).cast("int").alias("predicted"),
    )
