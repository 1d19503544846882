"""Finding known colors that a new color name probably misspells.

Two texts within n edits of each other have a text in common that each reaches
by deleting at most n characters. Joining on these shortened texts finds every
such pair without comparing all colors with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cyrillic small letters and the Latin ones that look the same, in the same order.
CYRILLIC = "авекмнорстух"
LATIN = "abekmhopctyx"


def shortened(text: Column, deletions: int) -> Column:
    """The distinct texts left after deleting up to so many characters."""

    def without_one(t: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    found = F.array(text)
    for _ in range(deletions):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def suggest_color_matches(new_keys: DataFrame, normalized_lookup: DataFrame, most_edits: int = 1) -> DataFrame:
    """Per new color, the nearest known colors within ``most_edits`` edits; ties give several rows.

    Known are the dictionary's colors and new ones seen earlier. Cyrillic
    letters count as the Latin letters that they look like.
    """

    def compared(key: str) -> Column:
        return F.translate(F.col(key), CYRILLIC, LATIN)

    colors = new_keys.select("normalized_key", "first_rank", compared("normalized_key").alias("text"))
    known = normalized_lookup.select(
        F.col("key").alias("candidate"), F.lit("dictionary").alias("source"), "color_code", F.lit(0).cast("long").alias("known_at")
    ).unionByName(
        new_keys.select(
            F.col("normalized_key").alias("candidate"),
            F.lit("new").alias("source"),
            F.lit(None).cast("string").alias("color_code"),
            F.col("first_rank").alias("known_at"),
        )
    )
    known = known.withColumn("known_text", compared("candidate"))
    pairs = (
        colors.withColumn("short", F.explode(shortened(F.col("text"), most_edits)))
        .join(known.withColumn("short", F.explode(shortened(F.col("known_text"), most_edits))), "short")
        .filter("known_at < first_rank")
        .drop("short")
        .distinct()
        .withColumn("distance", F.levenshtein("text", "known_text"))
        .filter(F.col("distance") <= most_edits)
    )
    nearest = F.min("distance").over(Window.partitionBy("normalized_key"))
    return (
        pairs.withColumn("nearest", nearest)
        .filter("distance = nearest")
        .select("normalized_key", "candidate", "source", "distance", "color_code")
    )
