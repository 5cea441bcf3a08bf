"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import read_documents, slices

# The pattern that goes with the rank files: tokens never cross its matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts above this length are encoded in parts of about this length.
PART_CHARS = 1 << 16
# White space after a word character always starts a new match of PATTERN.
SAFE_BOUNDARY = re.compile(r"(?<=\w)(?=[ \t\n])")


def parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where no match of ``PATTERN`` can span the cut, so the
    parts' tokens are the text's tokens."""
    start = 0
    while len(text) - start > part_chars:
        cut = SAFE_BOUNDARY.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def read_ranks(path: str) -> bytes:
    """The rank file's content, which tasks get with their code."""
    with open(path, "rb") as file:
        return file.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines() or [])}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


class Coder:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, ranks: bytes) -> None:
        self.encoding = encoding(ranks)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids; a null or empty text has none.  Strings that name
        special tokens are ordinary text."""
        found = [self.encoding.encode_to_numpy(x, disallowed_special=()) for x in parts(text or "") if x]
        return np.concatenate(found).astype("<u4") if found else np.empty(0, "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for.  They are not forced into text,
        since a token may hold a part of a character."""
        return self.encoding.decode_bytes(ids.tolist())


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column, as ``Coder.encode`` gives them."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Coder(ranks)
        for texts in batches:
            found = [coder.encode(x.as_py()).view("<i4") for x in texts]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.int32), *found])
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """Decoded bytes of an id column; null ids stand for no bytes."""

    @F.arrow_udf("binary")
    def content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Coder(ranks)
        for lists in batches:
            yield pa.array([coder.decode(np.array(x.as_py() or [], "<u4")) for x in lists], pa.binary())

    return content(ids)


def round_trips(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode every ``text``: (``doc_id``, ``n_tokens``,
    ``ids_sha256``, ``decoded_sha256``), in one pass that keeps neither ids
    nor bytes of more than one document."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(ranks)
        for batch in slices(batches):
            counts, ids_sha, decoded_sha = [], [], []
            for text in batch["text"]:
                ids = coder.encode(text.as_py())
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                decoded_sha.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(decoded_sha)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(digests, schema)


def token_ids(documents: DataFrame, ranks: bytes) -> DataFrame:
    """(``doc_id``, ``ids``) of every ``text``.  Ids that do not decode to the
    text's bytes fail the job."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(ranks)
        for batch in slices(batches):
            found = []
            for text in batch["text"].to_pylist():
                found.append(coder.encode(text))
                if coder.decode(found[-1]) != (text or "").encode():
                    raise ValueError("token ids do not decode to their text")
            ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view("<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trips(read_documents(spark, tables_dir), read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken"))
