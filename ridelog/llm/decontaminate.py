"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are TF-IDF vectors, weighted by how rare each word is in the whole
corpus. A randomised SVD, computed in tasks over the items, gives the latent space in
which every window of every document is compared with them by cosine: a passage stays
close to its item even when words were changed, swapped or added. Candidates are then
checked word by word: the longest common subsequence must cover most of the item, and
of its answer where the benchmark gives one.

The latent space has as many dimensions as items, so none of them fades in it. Only words
of the benchmark have a place there, and a window that holds all of a short item is a
candidate whatever else surrounds the item. Words of a short item are common together, so it
must stand in a text as an unbroken run.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

ITEMS_AT_ONCE = 500
BLOCKS_AT_ONCE = 4
SHORT_ITEM = 12
STEP_WORDS = 16
WORDS_AT_ONCE = 1024 * STEP_WORDS
MIN_SHARED = 0.5
MIN_COVERED = 0.65
_MARKS = string.punctuation + "…“”„‘’‚«»‹›–—¿¡·•"


def words_of(text: str | None) -> list[str]:
    """Words in lower case; punctuation ends a word and is left out, so marks put between words hide nothing."""
    text = (text or "").lower()
    for mark in _MARKS:
        text = text.replace(mark, " ")
    return text.split()


def word_numbers(text: str | None, vocabulary: dict[str, int]) -> np.ndarray:
    """Numbers of a text's words in order; -1 for each word the benchmark does not have."""
    words = words_of(text)
    return np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))


class Item:
    """A benchmark item prepared for the word-by-word check."""

    def __init__(self, item_id: object, text: str, answer: str | None, vocabulary: dict[str, int]) -> None:
        self.item_id = item_id
        self.words = [vocabulary[w] for w in words_of(text)]
        self.answer = [vocabulary[w] for w in words_of(answer)]
        self._answer_places = _places(self.answer)
        self._places = {word: 0 for word in self.answer} | _places(self.words)

    def covered(self, passage: list[int]) -> float:
        """Share of the item that a passage repeats in order; 0 unless it also repeats most of the answer, and all of a short item at a stretch."""
        if len(self.words) < SHORT_ITEM and not any(passage[k : k + len(self.words)] == self.words for k in range(len(passage))):
            return 0.0
        passage = [word for word in passage if word in self._places]
        if len(passage) < MIN_COVERED * len(self.words):
            return 0.0
        if common_words(self._answer_places, len(self.answer), passage) < MIN_COVERED * len(self.answer):
            return 0.0
        return common_words(self._places, len(self.words), passage) / max(1, len(self.words))


def _places(words: list[int]) -> dict[int, int]:
    places: dict[int, int] = {}
    for k, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << k
    return places


def common_words(places: dict[int, int], length: int, passage: list[int]) -> int:
    """Length of the longest common subsequence of a word list, given as the bits where each word stands, and a passage."""
    everything = (1 << length) - 1
    free = everything
    for word in passage:
        if hit := places.get(word, 0) & free:
            free = ((free + hit) | (free - hit)) & everything
    return length - free.bit_count()


@dataclass
class LatentIndex:
    """One block of benchmark items with unit latent vectors and their lengths before.

    ``rows`` gives each word's row in ``latent``, its latent vector by rarity; the last row, of
    zeros, is that of words the block does not have.
    """

    rows: np.ndarray
    latent: np.ndarray
    items: list[Item]
    vectors: np.ndarray
    lengths: np.ndarray

    def leaks_in(self, words: np.ndarray) -> list[tuple[object, float, float]]:
        """Items that a text, given as word numbers, leaks: id, best cosine and share covered. Long texts are searched part by part."""
        best: dict[int, tuple[float, float]] = {}
        for first in range(0, len(words), WORDS_AT_ONCE):
            self._search(words, first, best)
        return [(self.items[k].item_id, cosine, covered) for k, (covered, cosine) in sorted(best.items())]

    def _search(self, words: np.ndarray, first: int, best: dict[int, tuple[float, float]]) -> None:
        """Add to ``best`` the items leaked by the windows that start in the part of a text from word ``first``.

        What a window shares with an item is measured against the shorter vector of the two: other words
        lengthen a window's vector, and would hide a short item in it from a bound on the cosine.
        """
        part = words[first : first + WORDS_AT_ONCE + 2 * STEP_WORDS]
        steps = -(-len(part) // STEP_WORDS)
        padded = np.full(steps * STEP_WORDS, -1)
        padded[: len(part)] = part
        sums = np.zeros((steps + 2, self.latent.shape[1]), np.float32)
        np.sum(self.latent[self.rows[padded].reshape(steps, STEP_WORDS)], axis=1, out=sums[:steps])
        windows = (sums[:-2] + sums[1:-1] + sums[2:])[: -(-min(WORDS_AT_ONCE, len(words) - first) // STEP_WORDS)]
        shared = windows @ self.vectors.T
        near = shared >= MIN_SHARED * np.minimum(np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-6), self.lengths)
        for window, k in np.argwhere(near).tolist():
            start, margin = first + window * STEP_WORDS, len(self.items[k].words)
            covered = self.items[k].covered(words[max(0, start - margin) : start + 3 * STEP_WORDS + margin].tolist())
            if covered >= MIN_COVERED:
                cosine = float(shared[window, k] / np.linalg.norm(windows[window]))
                best[k] = max(best.get(k, (0.0, 0.0)), (covered, min(1.0, cosine)))


def word_rarity(docs: DataFrame, vocabulary: dict[str, int], text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of the benchmark's words over all documents."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[np.unique(word_numbers(text.as_py(), vocabulary))] += 1
                seen[-2] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["word", "docs"])

    table = docs.select(text_col).mapInArrow(count, "word bigint, docs bigint").groupBy("word").agg(F.sum("docs").alias("docs")).toArrow()
    seen = np.zeros(size + 2)
    seen[table.column("word").to_numpy()] = table.column("docs").to_numpy()
    return np.log((1 + seen[-2]) / (1 + seen[:size])) + 0.1


def latent_words(items: DataFrame, vocabulary: dict[str, int], rarity: np.ndarray, dimensions: int) -> np.ndarray:
    """Randomised SVD of the items' TF-IDF vectors: for each word its row of the leading right singular vectors.

    Tasks mix the words of their items with random weights; an orthonormal basis of the
    mixed items then lets a second pass shrink the matrix to a few rows, which are solved exactly.
    """
    size = len(vocabulary)

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(1).standard_normal((size, dimensions)).astype(np.float32)
        for batch in batches:
            rows = [[vocabulary[w] for w in words_of(t)] for t in batch.column("text").to_pylist()]
            mixed = [(rarity[r] @ random[r]).tolist() for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(mixed, pa.list_(pa.float64()))], ["row", "mixed"])

    table = items.select("row", "text").mapInArrow(mix, "row bigint, mixed array<double>").toArrow()
    mixed = np.zeros((len(table), dimensions))
    mixed[table.column("row").to_numpy()] = np.array(table.column("mixed").to_pylist())
    basis = np.linalg.qr(mixed)[0]

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = np.zeros((size, basis.shape[1]), np.float32)
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for word in words_of(text):
                    small[vocabulary[word]] += rarity[vocabulary[word]] * basis[row]
        used = np.flatnonzero(small.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(small[used]), pa.list_(pa.float32()))], ["word", "part"])

    small = np.zeros((size, basis.shape[1]))
    for part in items.select("row", "text").mapInArrow(shrink, "word bigint, part array<float>").toArrow().to_batches():
        np.add.at(small, part.column("word").to_numpy(), np.array(part.column("part").to_pylist()).reshape(len(part), -1))
    left, values, _ = np.linalg.svd(small, full_matrices=False)
    return left[:, values > 1e-6 * max(values[0], 1e-12)].astype(np.float32)


def build_indexes(docs: DataFrame, items: DataFrame, text_col: str = "text") -> tuple[dict[str, int], list[LatentIndex]]:
    """Word numbers and block by block indexes of a bounded list of items (``id``, ``text``, ``answer``) with words."""
    rows = [row for row in items.collect() if words_of(row["text"])]
    answers = [row["answer"] for row in rows if row["answer"] is not None]
    vocabulary = {w: k for k, w in enumerate(sorted({w for t in [*(row["text"] for row in rows), *answers] for w in words_of(t)}))}
    if not rows:
        return vocabulary, []
    rarity = word_rarity(docs, vocabulary, text_col)
    blocks = -(-len(rows) // ITEMS_AT_ONCE)
    return vocabulary, [_build_index(docs.sparkSession, rows[k::blocks], vocabulary, rarity) for k in range(blocks)]


def _build_index(spark: SparkSession, rows: list[Row], vocabulary: dict[str, int], rarity: np.ndarray) -> LatentIndex:
    own = {w: k for k, w in enumerate(sorted({w for row in rows for w in words_of(row["text"])}))}
    places = np.array([vocabulary[w] for w in own])
    numbered = spark.createDataFrame([(k, row["text"]) for k, row in enumerate(rows)], "row bigint, text string")
    latent = latent_words(numbered, own, rarity[places], len(rows))
    weighted = np.zeros((len(own) + 1, latent.shape[1]), np.float32)
    weighted[:-1] = rarity[places, None] * latent
    word_rows = np.full(len(vocabulary) + 1, len(own))
    word_rows[places] = np.arange(len(own))
    prepared = [Item(row["id"], row["text"], row["answer"], vocabulary) for row in rows]
    vectors = np.stack([weighted[word_rows[i.words]].sum(axis=0) for i in prepared])
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
    return LatentIndex(word_rows, weighted, prepared, vectors / lengths[:, None], lengths)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Pairs of a document and a benchmark item it repeats or paraphrases: both ids, ``cosine`` and ``covered``.

    With an answer column, most of an item's answer must be repeated too. About two thousand items
    are searched for at once, in blocks, in one reading of all documents in whole. Null and empty texts and
    items leak nothing; repeated rows are reported once for each row; other columns are ignored.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None)
    wanted = benchmark.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"), answer.cast("string").alias("answer"))
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, `{item_id_col}` string, cosine double, covered double"
    searches = max(1, -(-wanted.count() // (ITEMS_AT_ONCE * BLOCKS_AT_ONCE)))
    found = docs.sparkSession.createDataFrame([], schema)
    for search in range(searches):
        vocabulary, indexes = build_indexes(docs, wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(searches)) == search), text_col)
        if indexes:
            found = found.union(_search(docs.select(id_col, text_col), vocabulary, indexes, schema, found.columns))
    return found.withColumn(item_id_col, F.col(item_id_col).cast(benchmark.schema[item_id_col].dataType))


def _search(docs: DataFrame, vocabulary: dict[str, int], indexes: list[LatentIndex], schema: str, names: list[str]) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = word_numbers(text.as_py(), vocabulary)
                leaks += [(doc_id, *leak) for index in indexes for leak in index.leaks_in(words)]
            if leaks:
                kinds = [batch.schema.field(0).type, pa.string(), pa.float64(), pa.float64()]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*leaks, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(search, schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that leak no benchmark item, with all their columns. Rows without an id cannot be named and stay."""
    leaks = find_leaks(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("_leaked")).distinct()
    return docs.join(leaks, docs[id_col] == leaks["_leaked"], "left_anti")
