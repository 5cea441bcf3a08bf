from __future__ import annotations

import corpus_pipeline
from helpers import ODD, write_documents

from tidepool.llm import shingle_join


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    # A benchmark item, an address and repeated texts made up for the test.
    item = "which of these seven copper kettles was left on the northern window sill before the long winter began"
    prose = " ".join(f"word{i}" for i in range(40))
    rows = [
        *ODD,
        (100, f"{prose} one", "en", "a", 1),
        (101, f"{prose} two", "en", "a", 1),
        (102, f"They asked {item} and nobody knew", "en", "a", 1),
        (103, "write to someone@mail.example.com for the plain details", "en", "a", 1),
    ]
    folder = write_documents(spark, tmp_path, rows, extra="leaks")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, apply(spark, docs, folder)
        assert docs.columns == columns, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert {1, 2, 3, None, 7, 9, 11, 12, 103} <= set(kept) and len(kept) == 11
    assert (4 in kept) != (5 in kept) and (100 in kept) != (101 in kept) and 102 not in kept
    assert kept[103] == "write to <email> for the plain details" and kept[2] is None
    assert corpus_pipeline.run(spark, folder).count() == len(kept)


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other text with words in it"), (None, None), (None, "")]
    kept = shingle_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, rows[1:]))
