"""Token ids in seekable compressed files.

A file holds independent zstandard frames.  Each frame's content is a block of
documents: their number (uint32), their ids (int64), their token counts
(uint32) and then all token ids (uint32), little-endian.  After the frames
come two skippable frames that ordinary zstandard tools ignore: the first
``doc_id`` of every frame, and the seek table with every frame's compressed
and plain size and the low half of its content's XXH64.  A reader finds a
document's frame by bisection and decompresses that frame only.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.byte_pairs import PATTERN
from tidepool.llm.common import input_splits, read_documents, shared_folder, slices
from tidepool.session import cut_lineage

SKIPPABLE_DOCS, SKIPPABLE_SEEK, SEEK_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FRAME_IDS = 1 << 18
# A null doc_id is stored as the smallest 64-bit integer.
NO_ID = -(1 << 63)
# White space and the word after it.  No token spans two such pieces.
PIECE = re.compile(r"\s*\S+|\s+")
# White space on which regular-expression engines disagree, or that is not ASCII.
RARE_SPACE = re.compile(r"[^\S \t-\r]")
WORD = regex.compile(PATTERN)
MAX_KNOWN = 300_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if it is printable in Latin-1, else the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Known(dict):
    """Results of a function by argument.  The first ``MAX_KNOWN`` are kept,
    frequent arguments among them, until as many others were computed; then
    all are forgotten.  This bounds memory and changes no result."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute, self.others = compute, 0

    def __missing__(self, key: str) -> bytes:
        found = self.compute(key)
        if len(self) < MAX_KNOWN:
            self[key] = found
        else:
            self.others += 1
            if self.others == MAX_KNOWN:
                self.clear()
                self.others = 0
        return found


class PieceEncoder:
    """Encodes texts with a byte-level tokenizers model, seldom the same word twice.

    Texts are cut at white space and then by the model's own split pattern.
    The library encodes each word that results, and texts with unusual white
    space whole."""

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.characters = byte_characters()
        self.tokenize = self.tokenizer.model.tokenize
        self.words, self.pieces = Known(self._word), Known(self._piece)

    def _word(self, word: str) -> bytes:
        tokens = self.tokenize(word.encode().decode("latin-1").translate(self.characters))
        return array("I", [x.id for x in tokens]).tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece[0] == " " and piece[1:].isalpha():  # a word by itself
            return self._word(piece)
        return b"".join([self.words[x] for x in WORD.findall(piece)])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as packed little-endian uint32."""
        if RARE_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))


@lru_cache(maxsize=1)
def piece_encoder(model: str) -> PieceEncoder:
    """One encoder for all tasks that a worker process runs."""
    return PieceEncoder(model)


def write_file(output, documents: Iterator[tuple[int, bytes]], frame_ids: int = FRAME_IDS) -> tuple[int, int]:
    """Write (doc_id, packed ids) pairs, ascending by doc_id, and return the
    number of documents and of ids."""
    press = zstandard.ZstdCompressor(level=1)
    seek, first, total = [], [], [0, 0]

    def flush(keys: list[int], packed: list[bytes]) -> None:
        counts = np.array([len(x) // 4 for x in packed], "<u4")
        plain = struct.pack("<I", len(keys)) + np.array(keys, "<i8").tobytes() + counts.tobytes() + b"".join(packed)
        frame = press.compress(plain)
        output.write(frame)
        seek.append(struct.pack("<III", len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        first.append(keys[0])
        total[0] += len(keys)
        total[1] += int(counts.sum())

    keys, packed, held = [], [], 0
    for key, ids in documents:
        keys.append(key)
        packed.append(ids)
        held += len(ids) // 4
        if held >= frame_ids:
            flush(keys, packed)
            keys, packed, held = [], [], 0
    if keys:
        flush(keys, packed)
    index = np.array(first, "<i8").tobytes()
    output.write(struct.pack("<II", SKIPPABLE_DOCS, len(index)) + index)
    table = b"".join(seek) + struct.pack("<IBI", len(seek), HAS_CHECKSUMS, SEEK_MAGIC)
    output.write(struct.pack("<II", SKIPPABLE_SEEK, len(table)) + table)
    return total[0], total[1]


class TokenFile:
    """Reads one file; ``source`` is a seekable binary file."""

    def __init__(self, source) -> None:
        self.source = source
        end = source.seek(0, os.SEEK_END)
        source.seek(end - 9)
        n, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEK_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError("no seek table at the end of the token file")
        source.seek(end - 9 - 12 * n - 8 - 8 * n)
        self.first = np.frombuffer(source.read(8 * n), "<i8")
        source.seek(8, os.SEEK_CUR)
        self.frames = np.frombuffer(source.read(12 * n), "<u4").reshape(n, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.frames[:, 0], dtype=np.int64)])

    def frame(self, at: int) -> Iterator[tuple[int, np.ndarray]]:
        """(doc_id, ids) pairs of one frame, after a check of its checksum."""
        self.source.seek(int(self.starts[at]))
        size, plain_size, checksum = map(int, self.frames[at])
        plain = zstandard.ZstdDecompressor().decompress(self.source.read(size), max_output_size=plain_size)
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {at} of the token file is damaged")
        n = struct.unpack_from("<I", plain)[0]
        keys = np.frombuffer(plain, "<i8", n, 4)
        counts = np.frombuffer(plain, "<u4", n, 4 + 8 * n)
        ids = np.frombuffer(plain, "<u4", -1, 4 + 12 * n)
        ends = np.cumsum(counts, dtype=np.int64)
        for key, end, count in zip(keys.tolist(), ends.tolist(), counts.tolist(), strict=True):
            yield key, ids[end - count : end]

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        for at in range(len(self.frames)):
            yield from self.frame(at)

    def document(self, doc_id: int) -> list[np.ndarray]:
        """Ids of every document stored under ``doc_id``, reading only the
        frames that can hold it."""
        low = max(0, int(np.searchsorted(self.first, doc_id, "left")) - 1)
        high = int(np.searchsorted(self.first, doc_id, "right"))
        return [ids for at in range(low, high) for key, ids in self.frame(at) if key == doc_id]


def _open(path: str, mode: str):
    """Open a file of any file system that pyarrow knows, by its URI or path."""
    if "://" not in path:
        path = "file://" + path.removeprefix("file:")
    system, name = fs.FileSystem.from_uri(path)
    if mode == "w":
        system.create_dir(name.rpartition("/")[0], recursive=True)
        return system.open_output_stream(name, compression=None)
    return system.open_input_file(name)


def write_token_files(documents: DataFrame, folder: str, model: str, end_id: int) -> DataFrame:
    """Encode ``text`` with the tokenizers model (its JSON content), append
    ``end_id`` to each document, and write files in ascending ``doc_id``.

    Returns a row for each file: ``part`` (files ascend with it), ``path``,
    ``n_docs``, ``n_ids``.  A null text is empty; rows with the same
    ``doc_id`` follow each other in the order of their texts.  Every attempt
    of a task writes a file of its own, and the result names only files of
    attempts that succeeded."""
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.zst"
        coder = piece_encoder(model)
        rows = (
            (NO_ID if key is None else key, coder.encode(text.as_py() or "") + end)
            for batch in slices(batches)
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
        )
        with _open(path, "w") as output:
            docs, ids = write_file(output, rows)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [docs], "n_ids": [ids]})

    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(input_splits(documents), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return cut_lineage(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of ``files``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``, all from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with _open(path, "r") as source:
                    stored = TokenFile(source)
                    for at in range(len(stored.frames)):
                        rows = []
                        for key, ids in stored.frame(at):
                            rows.append((None if key == NO_ID else key, start, len(ids), zlib.crc32(ids)))
                            start += len(ids)
                        columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    spread = placed.select("path", "start").repartition(input_splits(files))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every document into token files and read them back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        model = file.read()
    documents = read_documents(spark, tables_dir)
    return read_token_files(write_token_files(documents, shared_folder(spark, "token-files"), model, end_id=2))
