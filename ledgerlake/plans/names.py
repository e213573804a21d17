"""Suggestions for names that a load rejects as unknown: stored names within two typing errors.

Names are found by what is left of them without up to two characters. Two names within two errors have such a rest in
common, even if only their beginnings are looked at, so rejected and stored names meet by an ordinary join on these
rests, and no name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import name_key
from ledgerlake.plans.quality import name_index
from ledgerlake.sources.tables import Tables

MOST_ERRORS = 2
#: Characters at the beginning of a name that rests are made of: at most 106 for each name, however long it is.
BEGINNING = 14


def shortened(text: Column) -> Column:
    """All texts that are ``text`` without one character."""
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), without)).otherwise(
        F.array().cast("array<string>"))


def rests(name: str) -> Column:
    """The beginning of a name, whole and without one or two of its characters."""
    whole = F.substring(name, 1, BEGINNING)
    return F.array_distinct(F.concat(F.array(whole), shortened(whole), F.flatten(F.transform(shortened(whole), shortened))))


def suggest_names(rejected: DataFrame, t: Tables) -> DataFrame:
    """For each (kind, name) that no stored row has, the stored names at the smallest distance, if it is at most two.

    Kinds are user, vendor and bank. Names are compared in lower case without trailing spaces, and returned so. The
    distance counts inserted, deleted and replaced characters. ``matches`` counts the rows with the suggested name:
    above one, it is ambiguous too. Null names, and names without a stored one that is close enough, give no row.
    """
    known = name_index(t).select("kind", F.col("_key").alias("suggestion"), "matches")
    asked = rejected.select("kind", name_key("name").alias("name")).where("name is not null").distinct()
    unknown = asked.join(known.withColumnRenamed("suggestion", "name"), ["kind", "name"], "left_anti")
    left = unknown.select("kind", "name", F.explode(rests("name")).alias("rest"))
    right = known.select("kind", "suggestion", F.explode(rests("suggestion")).alias("rest"))
    distance = F.levenshtein("name", "suggestion", MOST_ERRORS)  # -1 if it is larger
    pairs = (left.join(right, ["kind", "rest"]).where(F.abs(F.length("name") - F.length("suggestion")) <= MOST_ERRORS)
             .select("kind", "name", "suggestion").distinct().withColumn("distance", distance).where("distance >= 0"))
    nearest = pairs.groupBy("kind", "name").agg(F.min("distance").alias("distance"))
    return (pairs.join(nearest, ["kind", "name", "distance"]).join(known, ["kind", "suggestion"])
            .select("kind", "name", "suggestion", "distance", "matches"))
