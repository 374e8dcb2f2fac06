"""Similar names: which ones a few changed characters turn into a more frequent one.

Names are joined on what two similar ones must have in common, so that not all pairs are compared:

* Short names: what is left after deleting up to ``distance`` characters.
* Longer names: a pair of adjacent characters. An edit changes at most two pairs, so it's enough to
  compare each name's ``2 * distance + 1`` rarest ones, and no common pair such as ``de`` forms a
  large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _deletions(text: Column) -> Column:
    """All texts that are ``text`` without one of its characters."""
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.transform(F.sequence(F.lit(1), F.length(text)), without))


def _shared_parts(names: DataFrame, distance: int) -> DataFrame:
    """(part, name, n): any two names within ``distance`` have at least one part in common."""
    short = 2 * distance + 1
    left = F.array("name")
    for _ in range(distance):
        left = F.array_distinct(F.concat(left, F.flatten(F.transform(left, _deletions))))
    remains = names.where(F.length("name") <= short + distance).select(F.explode(left).alias("rest"), "name", "n")

    pairs = F.transform(F.sequence(F.lit(1), F.length("name") - 1), lambda i: F.substring(F.col("name"), i, F.lit(2)))
    # A digest stands for the name, as a long name would be repeated for each of its characters.
    long = names.where(F.length("name") > short).withColumn("digest", F.sha2("name", 256))
    held = long.select("digest", pairs.alias("pairs")).select("digest", F.posexplode("pairs").alias("place", "pair"))
    held = held.withColumn("again", F.row_number().over(Window.partitionBy("digest", "pair").orderBy("place")))
    often = held.groupBy("pair").agg(F.count("*").alias("often"))
    rarest = F.row_number().over(Window.partitionBy("digest").orderBy("often", "pair", "again"))
    rare = held.join(often, "pair").withColumn("rarity", rarest).where(F.col("rarity") <= 2 * distance + 1)
    rare = rare.select("digest", "pair").distinct().join(long, "digest")
    return remains.select(F.struct(F.lit("rest").alias("kind"), F.col("rest").alias("text")).alias("part"), "name", "n").union(
        rare.select(F.struct(F.lit("pair"), "pair"), "name", "n")
    )


def likely_names(names: DataFrame, distance: int = 2) -> DataFrame:
    """(name, n, likely, likely_n, distance) of every name that resembles a more frequent one.

    ``names`` holds distinct names with their counts ``n``. ``likely`` is the nearest name with a
    higher count, at most ``distance`` inserted, deleted or replaced characters away; ties go to the
    higher count, then to the smaller name. NULL names resemble nothing.
    """
    parts = _shared_parts(names.select("name", "n"), distance)
    other = parts.select("part", F.col("name").alias("likely"), F.col("n").alias("likely_n"))
    near = F.abs(F.length("name") - F.length("likely")) <= distance
    found = parts.join(other, "part").where((F.col("likely_n") > F.col("n")) & near)
    found = found.withColumn("distance", F.levenshtein("name", "likely", distance)).where(F.col("distance") >= 0)
    best = F.min(F.struct("distance", (-F.col("likely_n")).alias("less"), "likely")).alias("best")
    return found.groupBy("name", "n").agg(best).select("name", "n", "best.likely", (-F.col("best.less")).alias("likely_n"), "best.distance")
