from __future__ import annotations

import base64
import hashlib
import io
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from helpers import ODD, write_documents
from tokenizers import Tokenizer

from tidepool.llm import byte_pairs, mixture_shards, token_files


def folder(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def test_shards_hold_every_row_and_the_mixture(spark):
    rows = [(i, "big" if i % 3 else None if i % 2 else "small") for i in range(2400)]
    dealt = mixture_shards.interleave(spark.createDataFrame(rows, "doc_id long, source string"), 24).collect()
    assert sorted(r.doc_id for r in dealt) == list(range(2400))
    for shard in range(24):
        own = [r for r in dealt if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(100))
        sources = Counter(r.source for r in own)
        assert abs(sources["big"] - 1600 / 24) <= 2 and abs(sources["small"] - 400 / 24) <= 2


def test_shards_of_odd_and_empty_tables(spark, tmp_path):
    dealt = mixture_shards.document_shards(spark, write_documents(spark, tmp_path / "a", extra="shard")).collect()
    assert len(dealt) == len(ODD) and Counter(r.shard for r in dealt).most_common(1)[0][1] == 1
    assert sorted((r["size"], r.text_crc32) for r in dealt) == sorted(
        (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t, *_ in ODD
    )
    assert mixture_shards.document_shards(spark, write_documents(spark, tmp_path / "b", [])).count() == 0


def test_byte_pairs_are_those_of_whole_texts(spark, tmp_path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(folder("byte_bpe_multi_50k.tiktoken"), "rb"))}
    whole = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.document_tokens(spark, write_documents(spark, tmp_path, extra="ids")).collect()
    expected = []
    for key, text, *_ in ODD:
        ids = whole.encode_ordinary(text or "")
        packed = np.array(ids, "<u4").tobytes()
        expected.append((key, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_id_and_byte_columns(spark):
    from pyspark.sql import functions as F

    ranks = byte_pairs.read_ranks(folder("byte_bpe_multi_50k.tiktoken"))
    table = spark.createDataFrame([("größe \U0001f600",), (None,), ("",)], "text string")
    coded = table.withColumn("ids", byte_pairs.encode(F.col("text"), ranks))
    rows = coded.withColumn("bytes", byte_pairs.decode(F.col("ids"), ranks)).collect()
    assert [bytes(r["bytes"]).decode() for r in rows] == [r.text or "" for r in rows]
    assert len(rows[0].ids) > 2


def test_words_are_encoded_as_in_whole_texts():
    whole = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    coder = token_files.PieceEncoder(open(folder("byte_bpe_50k.json"), encoding="utf-8").read())
    for text in ["it's  'so' \n\n 's !'s a''s x²2 _a_1", "\t tabs\tand  two \r\n", "über\xa0 \xa0wide \x1c", "<|endoftext|>", "a" * 999]:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_long_texts_are_cut_at_safe_places():
    text = "word's  and 12 été!\n\n next" * 400
    cut = list(byte_pairs.parts(text, 100))
    coder = byte_pairs.encoding(byte_pairs.read_ranks(folder("byte_bpe_multi_50k.tiktoken")))
    assert len(cut) > 50 and "".join(cut) == text
    assert [i for x in cut for i in coder.encode_ordinary(x)] == coder.encode_ordinary(text)


def test_token_files_round_trip(spark, tmp_path):
    whole = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    found = token_files.document_token_files(spark, write_documents(spark, tmp_path, extra="start")).collect()
    start, expected = 0, []
    for key, text, *_ in sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_token_file_reads_single_documents_and_finds_damage():
    packed = [(i // 2, np.full(i + 1, i, "<u4").tobytes()) for i in range(40)]
    output = io.BytesIO()
    assert token_files.write_file(output, iter(packed), frame_ids=50) == (40, 820)
    stored = token_files.TokenFile(io.BytesIO(output.getvalue()))
    assert len(stored.frames) > 5
    assert [x.tolist() for x in stored.document(7)] == [[14] * 15, [15] * 16]
    assert stored.document(99) == []
    damaged = bytearray(output.getvalue())
    damaged[int(stored.starts[1]) + 20] ^= 255
    with pytest.raises(Exception, match="."):
        list(token_files.TokenFile(io.BytesIO(bytes(damaged))))
