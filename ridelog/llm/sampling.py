"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(docs: DataFrame, rows: int, id_col: str) -> DataFrame:
    """At most ``rows`` documents with an id, chosen by a hash of it, so every run takes the same ones.

    Only ids are ranked; the texts of the chosen documents are read afterwards.
    """
    ids = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_sampled")).distinct()
    chosen = ids.orderBy(F.xxhash64("_sampled"), "_sampled").limit(rows)
    return docs.join(F.broadcast(chosen), docs[id_col] == chosen["_sampled"], "left_semi")
