"""Station names that differ by one typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelog.operators.audit import station_name_key


def name_visits(stations: DataFrame) -> DataFrame:
    """How often each station name occurs (``name, visits``), whatever its case and white space; ``null`` is no name.

    ``stations`` has one row a visit in column ``station``. Spellings are counted first, so keys are made once for each.
    """
    spellings = stations.where(F.col("station") != "null").groupBy("station").agg(F.count("*").alias("visits"))
    return spellings.groupBy(station_name_key(F.col("station")).alias("name")).agg(F.sum("visits").alias("visits"))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of names one typing error apart: a character missing, added or replaced, or two neighbours swapped.

    Names one error apart are equal once a character is taken out of one or both. So each name
    is indexed by itself and by what is left without each of its characters, and only names that
    share such a rest meet. Names with different digits are different places and never meet.
    """
    name = F.col("name")

    def without(k):
        return F.struct(
            k.alias("place"),
            F.substring(name, k, F.lit(1)).alias("char"),
            F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, F.length(name))).alias("rest"),
        )

    whole = F.array(F.struct(F.lit(0).alias("place"), F.lit("").alias("char"), name.alias("rest")))
    shorter = F.when(F.length(name) > 0, F.transform(F.sequence(F.lit(1), F.length(name)), without))
    entries = names.select("name", "visits", F.regexp_replace("name", "[^0-9]", "").alias("digits"), F.explode(F.concat(whole, F.coalesce(shorter, F.array()))).alias("e"))
    entries = entries.select("name", "visits", "digits", "e.*")
    other = entries.select("digits", "rest", *(F.col(c).alias(f"other_{c}") for c in ("name", "visits", "place", "char")))
    one_is_whole = (F.col("place") == 0) | (F.col("other_place") == 0)
    swapped = (F.abs(F.col("place") - F.col("other_place")) == 1) & (F.col("char") == F.col("other_char"))
    pairs = entries.join(other, ["digits", "rest"]).where(F.col("name") < F.col("other_name"))
    pairs = pairs.where(one_is_whole | (F.col("place") == F.col("other_place")) | swapped)
    return pairs.select("name", F.col("other_name").alias("other"), "visits", "other_visits").distinct()
