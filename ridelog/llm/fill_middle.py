"""Fill-in-the-middle samples, cut from texts that are stored as independent compressed frames.

A text is kept as a list of zstandard frames with the number of units (a run of ASCII
letters, or any other single character) and characters before each. A cut finds its frame
by these counts and unpacks only that one; frames between two cuts go into the sample as
they are. A sample is again a list of frames, in which every mark has its own: joined,
they are one valid zstandard stream, and the sections can be told apart to restore the text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
FRAMES = "array<struct<units: bigint, chars: bigint, data: binary>>"
_UNIT_REST = re.compile(rb"(?:(?<=[A-Za-z])[A-Za-z]+|[\x80-\xBF]+)?")
_packer, _unpacker = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def _pack(data: bytes) -> bytes:
    return _packer.compress(data)


def _unpack(frame: bytes) -> bytes:
    return _unpacker.decompress(frame)


_PACKED_MARKS = {mark: _pack(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}


def _first_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the units and where the characters of UTF-8 bytes start."""
    chars = (data & 0xC0) != 0x80
    letters = ((data | 0x20) - np.uint8(97)) < 26
    units = chars.copy()
    units[1:] &= ~(letters[1:] & letters[:-1])
    return units, chars


def to_frames(text: bytes, frame_bytes: int = FRAME_BYTES) -> tuple[int, list[dict]]:
    """Number of units of a text, and its frames with the units and characters before each. No unit is split."""
    frames, start, units, chars = [], 0, 0, 0
    while start < len(text):
        end = _UNIT_REST.match(text, min(start + frame_bytes, len(text))).end()
        part = text[start:end]
        frames.append({"units": units, "chars": chars, "data": _pack(part)})
        unit_starts, char_starts = _first_bytes(np.frombuffer(part, np.uint8))
        units, chars, start = units + int(np.count_nonzero(unit_starts)), chars + int(np.count_nonzero(char_starts)), end
    return units, frames


class FramedText:
    """Reads parts of a text stored in frames; keeps the last frame it unpacked."""

    def __init__(self, units: int, frames: list[dict]) -> None:
        self._frames = frames
        self._edges = [*(frame["units"] for frame in frames), units]
        self._opened = -1

    def _open(self, k: int) -> None:
        if k != self._opened:
            self._data = _unpack(self._frames[k]["data"])
            units, self._chars = _first_bytes(np.frombuffer(self._data, np.uint8))
            self._starts = np.append(np.flatnonzero(units), len(self._data))
            self._opened = k

    def _frame_of(self, unit: int) -> int:
        return bisect_right(self._edges, unit) - 1

    def chars_before(self, unit: int) -> int:
        """Characters before a unit."""
        if not self._frames:
            return 0
        k = min(self._frame_of(unit), len(self._frames) - 1)
        self._open(k)
        return self._frames[k]["chars"] + int(np.count_nonzero(self._chars[: self._starts[unit - self._edges[k]]]))

    def section(self, first: int, end: int) -> Iterator[bytes]:
        """Compressed frames that hold the units from ``first`` up to ``end``; only frames that are cut get packed anew."""
        k = self._frame_of(first)
        while first < end:
            stop = min(end, self._edges[k + 1])
            if first == self._edges[k] and stop == self._edges[k + 1]:
                yield self._frames[k]["data"]
            else:
                self._open(k)
                yield _pack(self._data[self._starts[first - self._edges[k]] : self._starts[stop - self._edges[k]]])
            first, k = stop, k + 1


def sample_frames(text: FramedText, units: int, first: int, second: int, form: str) -> Iterable[bytes]:
    """Frames of a sample whose middle lies between two cuts, in the order of its form."""
    if form == "plain":
        return text.section(0, units)
    prefix = chain([_PACKED_MARKS[PREFIX]], text.section(0, first))
    middle = chain([_PACKED_MARKS[MIDDLE]], text.section(first, second))
    suffix = chain([_PACKED_MARKS[SUFFIX]], text.section(second, units))
    return chain(suffix, prefix, middle) if form == "spm" else chain(prefix, suffix, middle)


def restored_frames(frames: list[bytes], form: str) -> Iterator[bytes]:
    """Frames of the text that a sample was made from."""
    if form == "plain":
        yield from frames
        return
    starts = sorted((frames.index(packed), mark) for mark, packed in _PACKED_MARKS.items())
    ends = [start for start, _ in starts[1:]] + [len(frames)]
    sections = {mark: frames[start + 1 : end] for (start, mark), end in zip(starts, ends, strict=True)}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from sections[mark]


def store_frames(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as frames: its id, ``units``, ``frames``, and ``marked`` if its text holds a sample's mark.

    A null text counts as empty and has no frames; repeated rows stay repeated; other columns are ignored.
    """

    @F.arrow_udf(f"units bigint, marked boolean, frames {FRAMES}")
    def framed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
        for texts in batches:
            plain = [text.as_py() or b"" for text in texts]
            stored = [to_frames(text) for text in plain]
            marked = [any(mark in text for mark in _PACKED_MARKS) for text in plain]
            columns = [pa.array([units for units, _ in stored], pa.int64()), pa.array(marked, pa.bool_())]
            yield pa.StructArray.from_arrays([*columns, pa.array([f for _, f in stored], kind)], ["units", "marked", "frames"])

    return docs.select(id_col, framed(F.col(text_col).cast("binary")).alias("stored")).select(id_col, "stored.*")


def fill_in_middle(store: DataFrame, id_col: str = "doc_id", seed: int = 1) -> DataFrame:
    """Cut each stored text in three and put its middle last: ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the sample's ``frames``.

    Cuts and form follow from a hash of seed and id, so a sample can be drawn again and
    another seed gives other cuts. Some texts stay ``plain``, as do empty ones and those that
    hold a mark; ``psm`` samples begin with the prefix, ``spm`` samples with the suffix.
    Rows without an id are cut like an empty id.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    cuts = [draw[k] % (F.col("units") + 1) for k in range(2)]
    plain = (F.col("units") == 0) | F.col("marked") | (draw[2] % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(draw[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")

    @F.arrow_udf("prefix_chars bigint, middle_chars bigint, frames array<binary>")
    def cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            chars, samples = [], []
            for units, frames, first, second, name in zip(*batch, strict=True):
                units, first, second = units.as_py(), first.as_py(), second.as_py()
                text = FramedText(units, frames.as_py())
                samples.append(list(sample_frames(text, units, first, second, name.as_py())))
                before = text.chars_before(first), text.chars_before(second)
                chars.append((None, None) if name.as_py() == "plain" else (before[0], before[1] - before[0]))
            columns = [pa.array([pair[k] for pair in chars], pa.int64()) for k in range(2)]
            yield pa.StructArray.from_arrays([*columns, pa.array(samples, pa.list_(pa.binary()))], ["prefix_chars", "middle_chars", "frames"])

    planned = store.select(id_col, "units", "frames", F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"), form.alias("form"))
    sample = cut("units", "frames", "first", "second", "form").alias("sample")
    return planned.select(id_col, F.col("units").alias("n"), "form", sample).select(id_col, "n", "form", "sample.*")


def _of_samples(kind: str, read) -> object:
    """UDF over a sample's frames and form, one sample at a time."""

    @F.arrow_udf(kind)
    def of_batch(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for frames, forms in batches:
            yield pa.array([read(f.as_py(), form.as_py()) for f, form in zip(frames, forms, strict=True)])

    return of_batch


def sample_text(frames: Column, form: Column) -> Column:
    """A sample's text with its marks."""
    return _of_samples("string", lambda parts, _: b"".join(map(_unpack, parts)).decode("utf-8", "replace"))(frames, form)


def restored_text(frames: Column, form: Column) -> Column:
    """The text that a sample was made from."""
    return _of_samples("string", lambda parts, name: b"".join(map(_unpack, restored_frames(parts, name))).decode("utf-8", "replace"))(frames, form)


def sample_digests(samples: DataFrame) -> DataFrame:
    """``samples`` with ``output_sha256`` and ``restored_sha256`` in place of their frames, which are unpacked one after the other."""

    def digest(frames: Iterable[bytes]) -> str:
        total = hashlib.sha256()
        for frame in frames:
            total.update(_unpack(frame))
        return total.hexdigest()

    both = _of_samples("array<string>", lambda frames, form: [digest(frames), digest(restored_frames(frames, form))])
    found = samples.withColumn("digests", both("frames", "form")).drop("frames")
    return found.select(
        *(c for c in found.columns if c != "digests"),
        F.col("digests")[0].alias("output_sha256"),
        F.col("digests")[1].alias("restored_sha256"),
    )
