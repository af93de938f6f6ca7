"""Byte-level BPE encoding and decoding with forced boundaries.

BPE joins neighbouring parts only into tokens of the vocabulary. Two bytes that
stand side by side in no token can therefore never end up in one token: between
them there is a certain cut. Texts are cut there, each distinct fragment is
encoded once, and the fragments' ids are concatenated.

The split pattern of the tokenizer must also see no difference. It never lets a
token run from a non-space into a space, its only look-ahead concerns white space
and its only fixed strings are English contractions. So a cut is never taken after
white space or next to an apostrophe; elsewhere the pattern restarts at the cut
just as it would have gone on.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level tokenizer files that have "use_regex" set.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Fragments that a Python worker remembers between texts; beyond it the memory is emptied and filled anew.
# Frequent fragments come back at once, so more than this takes memory and saves no time.
FRAGMENTS_KEPT = 100_000
TEXTS_AT_ONCE = 1_000
_CODE_POINTS = 0x110000


def _byte_letters() -> dict[str, int]:
    """Tokenizer files write each byte as one printable character; the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class FragmentCodec:
    """Encodes and decodes with one tokenizer file; made once a Python worker.

    ``definition`` is the JSON text of a byte-level BPE tokenizer whose merges are in
    id order. Its added tokens are recognised in texts, as the file asks for.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        letters = _byte_letters()
        vocabulary = {bytes(letters[c] for c in token): k for token, k in spec["model"]["vocab"].items()}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text in added:
            vocabulary.pop(text.encode(), None)
        self._encoding = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens=added)
        self._added = set(added)
        self._pieces = {k: t for t, k in vocabulary.items()} | {k: t.encode() for t, k in added.items()}
        inside = np.zeros((256, 256), dtype=bool)
        for token in self._pieces.values():
            codes = np.frombuffer(token, np.uint8)
            inside[codes[:-1], codes[1:]] = True
        self._joined = inside
        self._first, self._last, self._open = _code_point_tables()
        self._known: dict[str, bytes] = {}

    def fragments(self, text: str) -> list[str]:
        """The text cut at every certain boundary."""
        if len(text) < 2:
            return [text] if text else []
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        left, right = points[:-1], points[1:]
        cut = ~self._joined[self._last[left], self._first[right]] & self._open[left] & (right != 39)
        edges = [0, *(np.flatnonzero(cut) + 1).tolist(), len(text)]
        return [text[i:j] for i, j in zip(edges, edges[1:], strict=False)]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        if len(self._known) > FRAGMENTS_KEPT:
            self._known.clear()
        known, parts = self._known, self.fragments(text)
        for part in parts:
            if part not in known:
                known[part] = self._ids(part)
        return b"".join([known[part] for part in parts])

    def _ids(self, part: str) -> bytes:
        if any(token in part for token in self._added):
            ids = self._encoding.encode(part, allowed_special=self._added, disallowed_special=())
        else:
            ids = self._encoding.encode_ordinary(part)
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: bytes) -> str:
        """Text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _code_point_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: its first and last UTF-8 byte, and whether a cut may follow it."""
    points = np.arange(_CODE_POINTS, dtype=np.uint32)
    last = np.where(points < 128, points, 128 | (points & 63)).astype(np.uint8)
    first = np.select(
        [points < 0x80, points < 0x800, points < 0x10000],
        [points, 0xC0 | (points >> 6), 0xE0 | (points >> 12)],
        0xF0 | (points >> 18),
    ).astype(np.uint8)
    may_follow = np.ones(_CODE_POINTS, dtype=bool)
    white = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    may_follow[[39, *white]] = False
    return first, last, may_follow


@lru_cache(maxsize=2)
def _codec(definition: str) -> FragmentCodec:
    return FragmentCodec(definition)


def read_definition(path: str) -> str:
    """Text of a tokenizer file. It is read where the job is started and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def round_trip(text: Column, definition: str) -> Column:
    """Encode and decode a text column: a struct of ``ids``, packed as little-endian unsigned
    32-bit numbers, and ``decoded``. A null text counts as empty."""

    @F.arrow_udf("ids binary, decoded string")
    def of_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(definition)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                ids = [codec.encode(t.as_py() or "") for t in batch.slice(start, TEXTS_AT_ONCE)]
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())], ["ids", "decoded"]
                )

    return of_batch(text)


def token_digests(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row a document: its number of tokens and checksums of its ids and its decoded text.

    The checksums let two runs be compared without storing either. Other columns are ignored.
    """
    coded = docs.select(id_col, round_trip(F.col(text_col), definition).alias("coded")).select(id_col, "coded.*")
    return coded.select(
        id_col,
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
