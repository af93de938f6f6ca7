"""Token ids of documents in seekable files of independent zstandard frames.

A file holds documents in ascending id order. Each frame carries whole documents:

    number of documents (u32), their ids (i64 each), their lengths (u32 each), token ids (u32 each)

Two trailing frames that any zstandard tool skips let a reader go straight to the
documents it wants: a directory with the first and last document id, the number of
documents and the number of tokens of each frame, and the standard seek table with
each frame's sizes and checksum. All numbers are little-endian.
"""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

FRAME_BYTES = 1 << 20
WORDS_KEPT = 800_000
_NO_ID = -(1 << 63)

_SKIPPABLE, _SEEK_FRAME, _SEEK_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_DIRECTORY = np.dtype([("first", "<i8"), ("last", "<i8"), ("docs", "<u4"), ("tokens", "<u8")])
_SEEK = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_PUNCTUATION = string.punctuation.replace("'", "")
_BEYOND_LATIN = re.compile("[^\x00-ɏ]")


class WordEncoder:
    """Encodes texts with a word-level tokenizer file, each distinct word once.

    The tokenizer lower-cases, drops white space and never joins words, so a text's ids
    are those of its words. Plain Latin words go straight to the BPE model; whatever
    needs the file's normaliser or split pattern goes through the whole tokenizer.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {"": b""}
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in plain)
        self._letters = {b: 256 + k for k, b in enumerate(others)}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        if len(self._known) > WORDS_KEPT:
            self._known = {"": b""}
        if "<|" not in text and not _BEYOND_LATIN.search(text):
            text = text.lower()
        known, words = self._known, text.replace("\n", " ").split(" ")
        for word in words:
            if word not in known:
                known[word] = self._ids(word)
        return b"".join([known[word] for word in words])

    def _ids(self, word: str) -> bytes:
        letters = word.rstrip(_PUNCTUATION)
        if letters.isalpha() and word.islower() and not _BEYOND_LATIN.search(letters):
            return self._piece(letters) + self._piece(word[len(letters) :])
        return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        if piece not in self._known:
            mapped = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self._letters)
            self._known[piece] = _packed([token.id for token in self._tokenizer.model.tokenize(mapped)])
        return self._known[piece]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


class FrameWriter:
    """Builds one file in memory-bounded frames."""

    def __init__(self, out) -> None:
        self._out, self._packer = out, zstandard.ZstdCompressor(level=1)
        self._ids: list[int] = []
        self._tokens: list[bytes] = []
        self._size = 0
        self.directory: list[tuple] = []
        self._seek: list[tuple] = []

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        """Append one document; ids must ascend, with those that are missing first."""
        self._ids.append(_NO_ID if doc_id is None else doc_id)
        self._tokens.append(tokens)
        self._size += len(tokens) + 12
        if self._size >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        lengths = np.array([len(t) // 4 for t in self._tokens], "<u4")
        plain = b"".join([struct.pack("<I", len(lengths)), np.array(self._ids, "<i8").tobytes(), lengths.tobytes(), *self._tokens])
        packed = self._packer.compress(plain)
        self._out.write(packed)
        self.directory.append((self._ids[0], self._ids[-1], len(lengths), int(lengths.sum(dtype=np.int64))))
        self._seek.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self._ids, self._tokens, self._size = [], [], 0

    def close(self) -> None:
        """Write the last frame, the directory and the seek table."""
        if self._ids:
            self._end_frame()
        directory = np.array(self.directory, _DIRECTORY).tobytes()
        seek = np.array(self._seek, _SEEK).tobytes() + struct.pack("<IBI", len(self._seek), 0x80, _SEEK_MAGIC)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(directory)) + directory)
        self._out.write(struct.pack("<II", _SEEK_FRAME, len(seek)) + seek)


class FrameReader:
    """Reads chosen frames of one file."""

    def __init__(self, source) -> None:
        self._source, size = source, source.size()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEK_MAGIC:
            raise ValueError("no seek table at the end of the file")
        tail = count * (_DIRECTORY.itemsize + _SEEK.itemsize) + 16 + 9
        source.seek(size - tail)
        tables = source.read(tail)
        self.directory = np.frombuffer(tables, _DIRECTORY, count, 8)
        self.seek_table = np.frombuffer(tables, _SEEK, count, 16 + count * _DIRECTORY.itemsize)
        self._at = np.concatenate([[0], np.cumsum(self.seek_table["packed"], dtype=np.int64)])

    def frame(self, number: int) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Document ids, lengths and packed token ids of one frame, with its checksum verified."""
        self._source.seek(int(self._at[number]))
        packed = self._source.read(int(self.seek_table["packed"][number]))
        plain = zstandard.ZstdDecompressor().decompress(packed)
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != int(self.seek_table["checksum"][number]):
            raise ValueError(f"frame {number} is damaged")
        (n,) = struct.unpack_from("<I", plain)
        return np.frombuffer(plain, "<i8", n, 4), np.frombuffer(plain, "<u4", n, 4 + 8 * n), plain[4 + 12 * n :]


def write_token_files(
    docs: DataFrame, folder: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every document, append ``end_id`` and write the ids to files under ``folder``.

    ``folder`` must be new and one that all executors can write to. Documents are ordered
    by id across files as well; those without an id come first, a null text has only the
    end id, repeated rows are all written. A task that runs again replaces its own file.
    Returns the stored list of frames: ``file``, ``frame``, ``first_id``, ``last_id``, ``docs``, ``tokens``.
    """
    spark = docs.sparkSession
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(definition), TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"tokens-{task.partitionId():06d}.zst"
        unfinished = f"{root}/_{name}.{task.taskAttemptId()}"
        with store.open_output_stream(unfinished) as out:
            writer = FrameWriter(out)
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    writer.add(doc_id, encoder.encode(text.as_py() or "") + end)
            writer.close()
        store.move(unfinished, f"{root}/{name}")
        rows = [(name, k, *row) for k, row in enumerate(writer.directory)]
        if rows:
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["file", "frame", "first_id", "last_id", "docs", "tokens"])

    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    frames = ordered.mapInArrow(write, "file string, frame bigint, first_id bigint, last_id bigint, docs bigint, tokens bigint")
    frames.write.parquet(f"{folder}/frames")
    return spark.read.parquet(f"{folder}/frames")


def read_token_files(spark: SparkSession, folder: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """Documents of a folder of token files: ``id``, ``start`` (tokens of all documents before it) and packed ``ids``.

    With an id range, only frames that can hold such documents are read.
    """
    frames = spark.read.parquet(f"{folder}/frames")
    files = frames.groupBy("file").agg(F.sum("tokens").alias("file_tokens"))
    before = F.sum("file_tokens").over(Window.orderBy("file")) - F.col("file_tokens")
    earlier = F.sum("tokens").over(Window.partitionBy("file").orderBy("frame")) - F.col("tokens")
    placed = frames.withColumn("earlier", earlier).join(files.select("file", before.alias("before")), "file")
    placed = placed.select("file", "frame", "first_id", "last_id", (F.col("before") + F.col("earlier")).alias("start"))
    wanted = F.lit(True)
    if first_id is not None:
        placed, wanted = placed.where(F.col("last_id") >= first_id), wanted & (F.col("id") >= first_id)
    if last_id is not None:
        placed, wanted = placed.where(F.col("first_id") <= last_id), wanted & (F.col("id") <= last_id)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        opened, reader = "", None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != opened:
                    opened, reader = row["file"], FrameReader(store.open_input_file(f"{root}/{row['file']}"))
                doc_ids, lengths, tokens = reader.frame(row["frame"])
                edges = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                parts = [tokens[4 * i : 4 * j] for i, j in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(row["start"] + edges[:-1]), pa.array(parts, pa.binary())],
                    ["id", "start", "ids"],
                )

    tasks = max(1, files.count())
    spread = placed.repartition(tasks, "file", "frame").sortWithinPartitions("file", "frame")
    return spread.mapInArrow(read, "id bigint, start bigint, ids binary").where(wanted)


def stored_token_digests(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """One row a stored document: where it starts in the whole token stream, its length and the checksum of its ids."""
    return read_token_files(spark, folder).select(
        F.col("id").alias(id_col),
        "start",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
