"""Removal of long strings that already occurred earlier in the corpus, by distributed prefix doubling.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier. As in the
building of a suffix array, positions are ranked by the string that starts there; Spark sorts
them by rank, equal neighbours share a string, and only positions whose rank is not yet unique
go on to a longer one, until the length is reached. Ranks of longer strings come from pairs of
ranks at growing offsets.

Two things keep this small. A text's neighbouring positions are ranked together: of all short
strings inside the next ``LENGTH`` bytes the one with the smallest hash, their anchor, depends on
these bytes alone, so positions with one anchor form a group, and equal strings always have equal
anchors. And each sorted batch settles all it can see; what lies at its edges is left to the next
round. So no list is ever gathered for a string, however often it occurs.

1. Groups are sorted by anchor and by the whole stretch of text they cover. A group whose stretch
   came before is a repeat in whole; one whose anchor is unique cannot be a repeat.
2. The first group of each other stretch stays. If its anchor has just one stretch, it is settled.
3. For the rest, each position is ranked by itself. Where its string may also be in another batch, this is
   done once more as in 1 and 2, with anchors nearly as long as the strings, so few positions are left to compare one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.session import new_run_folder

LENGTH = 100
ANCHOR = 32
LONG_ANCHOR = 92
PART_BYTES = 1 << 17
ROWS_AT_ONCE = 1 << 17
_random = np.random.default_rng(20)
_BYTE_RANKS = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
# One odd factor for each doubling; one less than it is even just once, so few bits are lost where both halves are alike.
_FACTORS = _random.integers(0, 1 << 62, 9, dtype=np.uint64) * np.uint64(4) + np.uint64(3)


def _mix(ranks: np.ndarray) -> np.ndarray:
    ranks = (ranks ^ (ranks >> np.uint64(32))) * _FACTORS[7]
    return ranks ^ (ranks >> np.uint64(29))


def ranks_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranks of the strings that start at each byte: as long as an anchor, as a long anchor, and of full length."""
    ranks, size, level = _BYTE_RANKS[data], 1, 0
    while 2 * size <= LENGTH:
        ranks = ranks[:-size] * _FACTORS[level] + ranks[size:]
        size, level = 2 * size, level + 1
        if size == ANCHOR:
            anchors = _mix(ranks)
    long_anchors, full = (_mix(ranks[: len(ranks) - rest] * _FACTORS[level] + ranks[rest:]) for rest in (LONG_ANCHOR - size, LENGTH - size))
    return anchors, long_anchors, full


def _stretch_ranks(full: np.ndarray, first: np.ndarray, more: np.ndarray) -> np.ndarray:
    return _mix(full[first] * _FACTORS[8] + full[first + more] + more.astype(np.uint64))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def groups_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups of neighbouring positions with one anchor: ranks of anchor and stretch, first position and number of further ones."""
    anchors, _, full = ranks_of(data)
    low = np.uint64((1 << 18) - 1)
    chosen = _window_minimum(anchors & ~low | np.arange(len(anchors), dtype=np.uint64), LENGTH - ANCHOR + 1) & low
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    more = np.append(first[1:], len(full)) - 1 - first
    return anchors[chosen[first].astype(np.int64)], _stretch_ranks(full, first, more), first, more


# A place is a number that orders the positions of one id: 24 bits of the text's hash, the position, and how many more follow in its group.
def _places(text_hash: int, starts: np.ndarray, more: np.ndarray | int = 0) -> np.ndarray:
    return (np.int64(text_hash) << 39) | (starts.astype(np.int64) << 7) | more


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(text_col).bitwiseAND(F.lit((1 << 24) - 1))


def _place_columns() -> list[Column]:
    place = F.col("place")
    return [
        F.shiftright(place, 39).alias("text_hash"),
        F.shiftright(place, 7).bitwiseAND(F.lit((1 << 32) - 1)).alias("start"),
        (place.bitwiseAND(F.lit(127)) + LENGTH).alias("length"),
    ]


def _ranked_groups(docs: DataFrame, id_type: str) -> DataFrame:
    """One row a group of positions: ``anchor``, ``stretch``, ``id``, ``place``. Long texts are taken part by part."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked, waiting = [], 0
            for row, (text_hash, text) in enumerate(zip(batch.column("text_hash").to_pylist(), batch.column("text"), strict=True)):
                data = np.frombuffer(text.as_py(), np.uint8)
                for start in range(0, len(data) - LENGTH + 1, PART_BYTES):
                    anchor, stretch, first, more = groups_of(data[start : start + PART_BYTES + LENGTH - 1])
                    ranked.append((anchor.view(np.int64), stretch.view(np.int64), np.full(len(first), row), _places(text_hash, first + start, more)))
                    waiting += len(first)
                    if waiting > ROWS_AT_ONCE:
                        yield table(ranked, batch)
                        ranked, waiting = [], 0
            if ranked:
                yield table(ranked, batch)

    def table(ranked: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        anchor, stretch, row, place = (pa.array(np.concatenate(column)) for column in zip(*ranked, strict=True))
        return pa.RecordBatch.from_arrays([anchor, stretch, batch.column("id").take(row), place], ["anchor", "stretch", "id", "place"])

    long_enough = docs.where(F.octet_length("text") >= LENGTH).select("id", "text_hash", F.col("text").cast("binary").alias("text"))
    return long_enough.mapInArrow(rank, f"anchor bigint, stretch bigint, id {id_type}, place bigint")


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True at each row that differs from the row before it, and at the first."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def _id_codes(ids: pa.Array) -> np.ndarray:
    return ids.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)


def _settle_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark sorted groups whose stretch came before in the batch as repeats, and leave out those with a unique anchor.

    The first and last row of a batch may go on in another one and always stay.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, stretch, place = (batch.column(c).to_numpy() for c in ("anchor", "stretch", "place"))
        ids = _id_codes(batch.column("id"))
        new_anchor, new_stretch = _changes(anchor), _changes(anchor, stretch)
        earliest = np.maximum.accumulate(np.where(new_stretch, np.arange(len(anchor)), 0))
        repeat = (ids != ids[earliest]) | (place != place[earliest])
        alone = new_anchor & np.append(new_anchor[1:], False)
        alone[0] = False
        keep = pa.array(np.flatnonzero(repeat | (new_stretch & ~alone)))
        yield pa.RecordBatch.from_arrays([*(c.take(keep) for c in batch.columns), pa.array(repeat).take(keep)], [*batch.schema.names, "repeat"])


def _stretches(packed: DataFrame, groups: DataFrame, id_type: str) -> DataFrame:
    """The text that each group covers: ``anchor``, ``id``, ``place``, ``covered``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, anchors, places, covered = [], [], [], []
            for row, (text, groups) in enumerate(zip(batch.column("packed"), batch.column("groups").to_pylist(), strict=True)):
                data = zstandard.decompress(text.as_py())
                for group in groups:
                    start = (group["place"] >> 7) & 0xFFFFFFFF
                    rows.append(row)
                    anchors.append(group["anchor"])
                    places.append(group["place"])
                    covered.append(data[start : start + (group["place"] & 127) + LENGTH])
            columns = [pa.array(anchors, pa.int64()), batch.column("id").take(pa.array(rows, pa.int64())), pa.array(places, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(covered, pa.binary())], ["anchor", "id", "place", "covered"])

    by_text = groups.groupBy("id", F.shiftright("place", 39).alias("text_hash")).agg(F.collect_list(F.struct("anchor", "place")).alias("groups"))
    joined = packed.join(by_text.withColumnRenamed("id", "of").withColumnRenamed("text_hash", "of_text"), F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")))
    return joined.select("id", "packed", "groups").mapInArrow(cut, f"anchor bigint, id {id_type}, place bigint, covered binary")


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal rows start, and how many rows follow in each."""
    first = np.flatnonzero(_changes(*columns))
    return first, np.append(first[1:], len(columns[0]))[: len(first)] - 1 - first


def _settle_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank each position of sorted stretches; give runs of those whose strings came before in the batch as repeats.

    Of the anchors at the edges of a batch, the other positions may come before in another batch. They are
    given too, in groups with one long anchor, each with the ranks of its positions.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, place, ids = batch.column("anchor").to_numpy(), batch.column("place").to_numpy(), _id_codes(batch.column("id"))
        sizes = (place & 127) + LENGTH
        begin = np.cumsum(sizes) - sizes
        _, long_anchors, full = ranks_of(np.frombuffer(b"".join(batch.column("covered").to_pylist()), np.uint8))
        row = np.repeat(np.arange(len(anchor)), sizes - LENGTH + 1)
        within = np.arange(len(row)) - np.repeat(np.cumsum(sizes - LENGTH + 1) - (sizes - LENGTH + 1), sizes - LENGTH + 1)
        full = full[begin[row] + within]
        at = ((place >> 7 << 7)[row]) + (within << 7)
        order = np.lexsort((np.arange(len(row)), full, anchor[row]))
        new = _changes(anchor[row][order], full[order])
        earliest = np.empty(len(row), np.int64)
        earliest[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))]
        repeat = (ids[row] != ids[row][earliest]) | (at != at[earliest])
        found = np.flatnonzero(repeat)
        first, more = _runs(found - np.arange(len(found)), row[found])

        edge = np.flatnonzero(~repeat & ((anchor == anchor[0]) | (anchor == anchor[-1]))[row])
        low = np.uint64(255)  # a stretch is shorter
        inside = (np.arange(sizes.sum()) - np.repeat(begin, sizes)).astype(np.uint64)[: len(long_anchors)]
        chosen = _window_minimum(long_anchors & ~low | inside, LENGTH - LONG_ANCHOR + 1)[(begin[row] + within)[edge]] & low
        edge_first, edge_more = _runs(edge - np.arange(len(edge)), row[edge], chosen)
        start = edge[edge_first]
        long_anchor = long_anchors[begin[row[start]] + chosen[edge_first].astype(np.int64)]

        keep = np.concatenate([found[first], start])
        columns = [
            pa.array(np.concatenate([anchor[row[found[first]]], long_anchor.view(np.int64)])),
            pa.array(np.concatenate([full[found[first]], _stretch_ranks(full, start, edge_more)]).view(np.int64)),
            batch.column("id").take(pa.array(row[keep])),
            pa.array(at[keep] | np.concatenate([more, edge_more])),
            pa.array(np.arange(len(keep)) < len(first)),
            pa.ListArray.from_arrays(pa.array(np.concatenate([np.zeros(len(first)), edge_first, [len(edge)]]).astype(np.int32)), pa.array(full[edge].view(np.int64))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "stretch", "id", "place", "repeat", "ranks"])


def _settle_rest(rows: DataFrame, *more: str) -> tuple[DataFrame, DataFrame]:
    """Rows of a string that came before, and the first row of each string with ``more`` of its columns, over all batches."""
    first = rows.groupBy("anchor", "stretch").agg(F.min(F.struct("id", "place", *more)).alias("first"))
    settled = rows.join(first.select("anchor", "stretch", "first.id", "first.place").toDF("anchor", "stretch", "first_id", "first_place"), ["anchor", "stretch"])
    repeats = settled.where(~(F.col("id").eqNullSafe(F.col("first_id")) & (F.col("place") == F.col("first_place"))))
    return repeats.select("id", "place"), first.select("anchor", "first.*")


def _with_shared_anchor(first: DataFrame) -> DataFrame:
    """The first rows of strings whose anchor is in other strings too; the rest cannot hold a repeat."""
    return first.join(first.groupBy("anchor").count().where("count > 1").select("anchor"), "anchor")


def repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stretches of text whose bytes all lie in strings that start earlier: ``id``, ``text_hash``, ``start``, ``length`` in bytes. They may overlap.

    Earlier means in a document with a smaller id, or further up in the same one; rows without an id come first.
    Rows that share an id but not the text are different documents, ordered by a hash of their texts.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    folder = new_run_folder(spark, "repeats")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).alias("id"), _text_hash(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    order = ["anchor", "stretch", "id", "place"]
    kinds = f"anchor bigint, stretch bigint, id {id_type}, place bigint, repeat boolean"
    ranked = _ranked_groups(texts, id_type).repartitionByRange(*order).sortWithinPartitions(*order)
    groups = stored(ranked.mapInArrow(_settle_groups, kinds), "groups")
    repeats, first = _settle_rest(groups.where("NOT repeat"))
    open_groups = stored(_with_shared_anchor(first), "open_groups")

    order = ["anchor", "id", "place"]
    covered = _stretches(pack_texts(texts), open_groups, id_type).repartitionByRange(*order).sortWithinPartitions(*order)
    positions = stored(covered.mapInArrow(_settle_positions, f"{kinds}, ranks array<bigint>"), "positions")
    more_repeats, first = _settle_rest(positions.where("NOT repeat"), "ranks")
    single = _with_shared_anchor(first).select("anchor", "id", "place", F.posexplode("ranks").alias("nth", "stretch"))
    place = F.shiftleft(F.shiftright("place", 7) + F.col("nth"), 7)
    last, _ = _settle_rest(stored(single.select("anchor", "stretch", "id", place.alias("place")), "single_positions"))
    found = [frame.where("repeat").select("id", "place") for frame in (groups, positions)]
    return found[0].union(found[1]).union(repeats).union(more_repeats).union(last).select("id", *_place_columns())


def pack_texts(texts: DataFrame) -> DataFrame:
    """``id``, ``text_hash`` and compressed text, which is what gets shuffled; a null text counts as empty."""

    @F.arrow_udf("binary")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            yield pa.array([packer.compress(text.as_py() or b"") for text in batch], pa.binary())

    return texts.select("id", "text_hash", pack(F.col("text").cast("binary")).alias("packed"))


def without_ranges(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[bytes, int]:
    """A text without the given ranges of bytes, and how many maximal runs of bytes were removed."""
    if not len(starts):
        return text, 0
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    first = np.append(True, starts[1:] > ends[:-1])
    starts, ends = starts[first], ends[np.append(np.flatnonzero(first)[1:] - 1, len(ends) - 1)]
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)), len(starts)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without its repeated bytes: its id, ``n_bytes``, ``n_spans`` (removed runs) and ``kept``, the other bytes.

    A cut can fall inside a character, so ``kept`` is binary. Null texts count as empty.
    Rows that repeat id and text are one document and come back repeated; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), _text_hash(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    ranges = repeated_strings(docs, id_col, text_col).groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "length")).alias("ranges"))
    ranges = ranges.select(F.col("id").alias("of"), F.col("text_hash").alias("of_text"), "ranges")

    @F.arrow_udf("n_bytes bigint, n_spans bigint, kept binary")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for packed, found in batches:
            rows = []
            for data, ranges in zip(packed, found, strict=True):
                text, places = zstandard.decompress(data.as_py()), ranges.values if ranges.is_valid else None
                starts, lengths = (places.field(k).to_numpy() for k in range(2)) if places is not None else ((), ())
                kept, spans = without_ranges(text, starts, lengths)
                rows.append((len(text), spans, kept))
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.StructArray.from_arrays(columns, ["n_bytes", "n_spans", "kept"])

    joined = pack_texts(texts).join(ranges, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left")
    return joined.select(F.col("id").alias(id_col), cut("packed", "ranges").alias("cut")).select(id_col, "cut.*")


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row a document: ``n_bytes``, ``n_removed``, ``n_spans`` and the checksum of the bytes that are left."""
    return remove_repeats(docs, id_col, text_col).select(
        id_col, "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
