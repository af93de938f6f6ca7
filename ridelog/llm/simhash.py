"""SimHash fingerprints of word shingles and the groups of documents they link.

Two fingerprints are linked when at most three of their 64 bits differ. Three
differing bits touch at most three of the eight bytes, so linked fingerprints
share at least five bytes in place. The search is an inverted index over
positional bytes with count filtering: fingerprints that meet in a posting list
are kept when at least five positional bytes agree, and only then compared bit
by bit.

One byte alone would put 1/256 of all fingerprints into each list. The bytes
are therefore indexed in threes: split the eight positions into two halves of
four; five shared bytes always put three into one half, so the four triples of
each half (eight lists a fingerprint, 2**24 values each) miss no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelog.llm.components import connected_components
from ridelog.session import materialize

MAX_BITS = 3
SHINGLE_WORDS = 3
_SEED = 42
_MIN_SHARED_BYTES = 8 - MAX_BITS
_TRIPLES = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
_HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as an unsigned 64-bit number; zero for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Every
    run of ``words`` words counts, repeats included; a shorter text is one shingle.
    """
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles = iter([b" ".join(found)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(found[k:] for k in range(words)), strict=False))
        total = len(found) - words + 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _HASHES_AT_ONCE):
        n = min(_HASHES_AT_ONCE, total - start)
        hashes = np.fromiter((digest(next(shingles), _SEED) for _ in range(n)), dtype=">u8", count=n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints as signed 64-bit numbers with the same bits."""

    @F.arrow_udf("bigint")
    def of_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            bits = np.fromiter((text_fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
            yield pa.array(bits.view(np.int64))

    return of_batch(text)


def _byte(value: str, k: int) -> Column:
    return F.shiftrightunsigned(F.col(value), 56 - 8 * k).bitwiseAND(F.lit(255))


def _same_bytes(a: str, b: str, positions: tuple[int, ...] | range) -> Column:
    """How many of the positional bytes of two fingerprints agree."""
    return sum((F.when(_byte(a, k) == _byte(b, k), 1).otherwise(0) for k in positions), F.lit(0))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fp``) that differ in at most three bits, each once.

    A pair can meet in several posting lists; it is taken from the first list it shares.
    """
    key = [
        F.lit(slot << 24) + _byte("fp", i) * 65536 + _byte("fp", j) * 256 + _byte("fp", k)
        for slot, (i, j, k) in enumerate(_TRIPLES)
    ]
    postings = prints.select("fp", F.posexplode(F.array(*key)).alias("slot", "list"))
    left = postings.select(F.col("fp").alias("a"), "slot", "list")
    right = postings.select(F.col("fp").alias("b"), "list")
    first_shared = F.lit(len(_TRIPLES))
    for slot, t in reversed(list(enumerate(_TRIPLES))):
        first_shared = F.when(_same_bytes("a", "b", t) == 3, slot).otherwise(first_shared)
    return (
        left.join(right, "list")
        .where(F.col("a") < F.col("b"))
        .where(_same_bytes("a", "b", range(8)) >= _MIN_SHARED_BYTES)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
        .where(first_shared == F.col("slot"))
        .select("a", "b")
    )


def _hex(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """One row a document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id it is linked to.

    Copies share a fingerprint and are folded into one before the search, so a group
    of copies of any size costs one entry. Null and empty texts have fingerprint zero
    and are linked like any other. A row without an id gets the group's smallest id
    (null if no row of the group has one); repeated rows come back repeated. Other
    columns of ``docs`` are ignored.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fp")))
    members = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = members.join(smallest, "root").select("fp", "component_id")
    return prints.join(component, "fp").select(
        F.col("id").alias(id_col), _hex(F.col("fp")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep the document with the smallest id of every group, with all its columns.

    Rows that repeat both id and text stay once. Rows without an id are dropped when
    linked to a document that has one and stay otherwise, as nothing can name them.
    Groups are found on fingerprints alone; texts are shuffled once at most.
    """
    groups = materialize(near_duplicate_groups(docs, id_col, text_col, words))
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_kept_id")).distinct()
    named = docs.join(kept, docs[id_col] == kept["_kept_id"], "left_semi").dropDuplicates([id_col, text_col])
    linked = groups.where(F.col("component_id").isNotNull()).select(F.col("fingerprint").alias("_linked")).distinct()
    unnamed = docs.where(F.col(id_col).isNull()).withColumn("_print", _hex(fingerprint(F.col(text_col), words)))
    unnamed = unnamed.join(linked, F.col("_print") == F.col("_linked"), "left_anti").drop("_print").dropDuplicates([text_col])
    return named.unionByName(unnamed)
