"""Runs of words that repeat with a fixed period, such as looping output or copied-over rows.

A run of period ``q`` is a stretch of at least six words and four periods in which words
``q`` apart are equal, ``q`` is the smallest such period, and no neighbour continues it.

The search is seed and extend. A run with a period of at least ``m`` words repeats itself,
one period further on, over at least ``3 * m`` words. So an index of word k-grams of that
length finds the run's first k-gram again exactly one period later, for every period from
``m`` up to ``k``: a nearer copy would give the run a smaller period. Such pairs of
neighbouring occurrences are the seeds; each is extended along its lag, and a table of how
far every lag has been followed keeps a run from being extended twice. A few lengths of
k-grams, each three times the last, cover all periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
WORDS_AT_ONCE = 1 << 20
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    mixed = left * _ODD[0] + right
    mixed ^= mixed >> np.uint64(32)
    return mixed * _ODD[1]


class KGrams:
    """Hashes of the k-grams of a list of numbers, for growing k."""

    def __init__(self, numbers: np.ndarray) -> None:
        self._length, self._hashes = 1, _pair(numbers.astype(np.uint64), np.uint64(1))

    def of_length(self, k: int) -> np.ndarray:
        """One hash for each k-gram, by where it starts: two overlapping halves of a power of two."""
        while 2 * self._length <= k:
            self._hashes = _pair(self._hashes[: -self._length], self._hashes[self._length :])
            self._length *= 2
        rest = k - self._length
        return _pair(self._hashes[: len(self._hashes) - rest], self._hashes[rest:])


def _by_hash(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Order of k-grams by hash, then place. Sorts packed numbers, unless cutting the hashes for that mixes two of them up."""
    low = np.uint64((1 << int(len(hashes)).bit_length()) - 1)
    packed = np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & low).astype(np.int64)
    cut_equal = (packed[1:] ^ packed[:-1]) <= low
    if (cut_equal & (hashes[order[1:]] != hashes[order[:-1]])).any():
        return np.argsort(hashes, kind="stable")
    return order


def _matching(words: np.ndarray, start: int, lag: int) -> int:
    """How many words from ``start`` on equal the word ``lag`` further on."""
    at, step = start, 32
    while at + lag < len(words):
        end = min(at + step, len(words) - lag)
        other = np.flatnonzero(words[at:end] != words[at + lag : end + lag])
        if len(other):
            return at + int(other[0]) - start
        at, step = end, step * 2
    return at - start


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as start, length and period, by start, in numbered words of several documents of the given sizes.

    A different negative number must stand behind each document.
    """
    ends = np.cumsum(sizes + 1) - 1
    size, left = np.repeat(sizes, sizes + 1), np.repeat(ends, sizes + 1) - np.arange(len(words))
    grams, found, least, k = KGrams(words), [], 1, MIN_WORDS - 1
    while MIN_PERIODS * least <= sizes.max(initial=0):
        places = np.flatnonzero((size >= max(MIN_WORDS, MIN_PERIODS * least)) & (left >= k))
        if len(places):
            hashes = grams.of_length(k)[places]
            order = _by_hash(hashes, places)
            lags = places[order[1:]] - places[order[:-1]]
            seeds = np.flatnonzero((hashes[order[1:]] == hashes[order[:-1]]) & (lags >= least) & (lags <= k))
            starts, lags = places[order[seeds]], lags[seeds]
            covered: dict[int, int] = {}
            for at in np.argsort(starts, kind="stable"):
                start, lag = int(starts[at]), int(lags[at])
                if start >= covered.get(lag, 0):
                    matching = _matching(words, start, lag)
                    covered[lag] = start + matching
                    if matching + lag >= max(MIN_WORDS, MIN_PERIODS * lag):
                        found.append((start, matching + lag, lag))
        least, k = k + 1, (MIN_PERIODS - 1) * (k + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_of_texts(texts: list[bytes]) -> list[tuple[int, list[dict], bytes]]:
    """For each text its number of words, its runs, and its words joined by one space with each run cut to its first period."""
    numbers: dict[bytes, int] = {}
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    coded = np.concatenate([[*(numbers.setdefault(w, len(numbers)) for w in words), -1 - k] for k, words in enumerate(split)])
    first_words = np.concatenate([[0], np.cumsum(sizes + 1)])
    runs: list[list[dict]] = [[] for _ in texts]
    for start, length, period in find_runs(coded, sizes):
        doc = int(np.searchsorted(first_words, start, side="right")) - 1
        runs[doc].append({"start": start - int(first_words[doc]), "length": length, "period": period})
    result = []
    for words, own in zip(split, runs, strict=True):
        kept = np.ones(len(words), bool)
        for run in own:
            kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
        result.append((len(words), own, b" ".join(words if kept.all() else [words[k] for k in np.flatnonzero(kept)])))
    return result


def _in_parts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Texts in lists of about a million words; a longer text has its own."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or b"")
        size += len(part[-1]) // 6
        if size >= WORDS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def periodic_runs(text: Column) -> Column:
    """Struct of a text's number of ``words``, its ``runs`` by start and period, and its ``collapsed`` text.

    Words are runs of anything but ASCII white space. The collapsed text keeps only the first
    period of each run. A null or empty text has no words, no runs and an empty collapsed text.
    """

    @F.arrow_udf(f"words bigint, runs {RUNS}, collapsed binary")
    def of_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for texts in batches:
            rows = [row for part in _in_parts(texts) for row in runs_of_texts(part)]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.list_(run), pa.binary()))]
            yield pa.StructArray.from_arrays(columns, ["words", "runs", "collapsed"])

    return of_batch(text.cast("binary"))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row a document: its number of runs, the run with most periods (nulls if there is none), and checksums.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a period) belong to
    the run with the greatest length by period; the first one wins ties. ``runs_sha256`` covers
    all runs, ``collapsed_sha256`` the text without repeats. Repeated rows stay repeated, rows
    without an id are reported like others, and other columns are ignored.
    """
    found = docs.select(id_col, periodic_runs(F.col(text_col)).alias("found")).select(id_col, "found.*")
    longest = F.aggregate(
        "runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return found.withColumn("longest", longest).select(
        id_col,
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
