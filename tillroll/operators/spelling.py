"""Descriptions that are probably typing errors of a more common one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Shorter texts differ by one letter too easily.
LEAST_LENGTH = 6


def description_typos(clean: DataFrame) -> DataFrame:
    """Each Description one letter away from a more common one: Lines, UsualDescription, UsualLines.

    One letter is added, left out or replaced. Texts whose digits differ, such as sizes, are different
    products. Of several more common ones the most common is taken, then the first in order.

    No text is compared with all others: two texts one letter apart become equal when each loses at most one
    letter, so they meet on a hash of what is left, and only such pairs are compared letter by letter.
    """
    named = clean.where(F.char_length("Description") >= LEAST_LENGTH).groupBy("Description").agg(F.count("*").alias("Lines"))
    text, length = F.col("Description"), F.char_length("Description")
    without = lambda k: F.xxhash64(F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, length)))
    left = F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.transform(F.sequence(F.lit(1), length), without)))
    digits = F.regexp_replace("Description", "[^0-9]", "").alias("digits")
    places = named.select("Description", "Lines", digits, F.explode(left).alias("left"))
    usual = places.select(F.col("Description").alias("UsualDescription"), F.col("Lines").alias("UsualLines"), "digits", "left")
    met = places.join(usual, ["left", "digits"]).where("UsualLines > Lines").drop("left", "digits").distinct()
    near = met.where(F.levenshtein("Description", "UsualDescription", 1) == 1)
    first = Window.partitionBy("Description").orderBy(F.desc("UsualLines"), "UsualDescription")
    return near.withColumn("place", F.row_number().over(first)).where("place = 1").select("Description", "Lines", "UsualDescription", "UsualLines")
