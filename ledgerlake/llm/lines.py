"""Remove repeated and nearly repeated lines by an exact set-similarity join.

A line is the set of its lower-case words, which white space parts. Two lines match if their Jaccard similarity is at
least ``SIMILARITY``; a line is removed if an earlier one matches it, in the order of document id and line number.
Lines without a word always stay. A line of very few words, or of one long word in a script without spaces, can match
only an equal set.

Words are ordered by rarity, so two matching lines share a word among the first few of each (the prefix).
Lines with a prefix word in common are compared by length, by that word's position, and by a 128-bit map of
their words, none of which loses a match; what is left is verified on the words themselves. Lines of equal sets
are one from the start. Most members of a large group of near copies match the earliest line that has one of
their words; they are removed first, and only the rest meets all lines, so a group doesn't make all its pairs.

Null texts stay null, and rows without an id keep their lines. Ids are expected to be unique: rows that share
one lose the same line numbers.
"""

from __future__ import annotations

from functools import reduce
from math import log
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import read_table
from ledgerlake.session import stored

SIMILARITY = 0.8
#: Words are counted by hash in so many groups, a fixed size; only the order of words depends on the counts. With few
#: groups, rare words share theirs with frequent ones, and more lines meet by frequent words.
RARITY_GROUPS = 65_536
#: Up to so many rows (some 50 to 100 MB) that name lines go to the texts; for more, the texts are shuffled to them.
BROADCAST_LINES = 1_000_000
#: Added to the position of a word whose line is already removed; more than any line has words.
REMOVED = 1 << 30
#: Bits of a word's hash that follow its rarity in the number that orders words.
HASH_BITS = 51
#: White space inside a line.
SPACE = " \t\x0b\f\r"


def words_of(line: Column) -> Column:
    """The words of a line that neither starts nor ends with white space."""
    other = [line.contains(space) for space in ("  ", *SPACE[1:])]
    # A single space parts words much faster than a pattern.
    return F.when(reduce(or_, other), F.split(line, f"[{SPACE}]+")).otherwise(F.split(line, " "))


def broadcast_if_few(named: DataFrame) -> DataFrame:
    """``named``, a stored table, marked for broadcast unless it has more than ``BROADCAST_LINES`` rows."""
    return F.broadcast(named) if named.count() <= BROADCAST_LINES else named


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc, line, raw): the lines that have a word, in lower case and without white space around them."""
    lines = docs.select("doc", F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "raw"))
    return lines.select("doc", "line", F.btrim("raw", F.lit(SPACE)).alias("raw")).where("raw != ''")


def word_group(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(RARITY_GROUPS - 1))


def rarities(docs: DataFrame) -> Column:
    """An array with the rank of each group of words: the logarithm of how often they occur, above ``HASH_BITS``."""
    words = lines_of(docs).select(F.explode(words_of(F.col("raw"))).alias("word"))
    counts = words.groupBy(word_group(F.xxhash64("word")).alias("word_group")).count()
    found = [0] * RARITY_GROUPS
    for group, n in counts.collect():  # one row for each group
        found[group] = int(log(n) * 100) << HASH_BITS
    # One text instead of thousands of literals; Spark turns it into an array once.
    return F.split(F.lit(",".join(map(str, found))), ",").cast("array<bigint>")


def line_prefixes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each line with a word: a hash of its set, its size, its 128-bit map, and its prefix of the rarest words.

    The prefix is empty if only an equal set can match. ``docs`` has the columns ``doc`` and ``text``.
    """
    rarity = rarities(docs)
    ranked = lambda h: F.coalesce(F.get(rarity, word_group(h).cast("int")), F.lit(0)).bitwiseOR(
        F.shiftrightunsigned(h, 64 - HASH_BITS))
    hashes = F.array_distinct(F.transform(words_of(F.col("raw")), lambda w: F.xxhash64(w)))
    ranks = lines_of(docs).select("doc", "line", F.sort_array(F.transform(hashes, ranked)).alias("ranks"))
    # The lowest six bits of a word choose its bit, and the next one its half.
    shift = lambda value, word: F.call_function("shiftleft", value, word.bitwiseAND(63).cast("int"))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    every = F.aggregate("ranks", zero, lambda bits, w: bits.bitwiseXOR(shift(one, w)))
    high = F.aggregate("ranks", zero, lambda bits, w: bits.bitwiseXOR(shift(F.shiftrightunsigned(w, 6).bitwiseAND(one), w)))
    size = F.size("ranks")
    # The most similar other set has one word more.
    length = F.when(size >= (size + 1) * similarity - 1e-9, size - F.ceil(size * similarity - 1e-9) + 1).otherwise(0)
    return ranks.select("doc", "line", F.xxhash64("ranks").alias("set"), size.alias("size"), every.alias("every"),
                        high.alias("high"), F.slice("ranks", F.lit(1), length.cast("int")).alias("prefix"))


def may_match(similarity: float) -> Column:
    """Whether rows ``a`` and ``b`` with the same prefix word can match; b is the earlier one.

    ``at`` counts the words before this one, and is ``REMOVED`` more if the line is already removed; removed lines
    still remove others. This is no filter of one side, so that Spark shuffles the words once for both.
    """
    total = F.col("a.size") + F.col("b.size")
    shared = F.ceil(total * (similarity / (1 + similarity)) - 1e-9)  # words that a match has in common
    every, high = (F.col(f"a.{bits}").bitwiseXOR(F.col(f"b.{bits}")) for bits in ("every", "high"))
    # The cheapest and strictest come first: most pairs end there.
    return (((F.col("b.doc") < F.col("a.doc")) | (F.col("b.doc") == F.col("a.doc")) & (F.col("b.line") < F.col("a.line")))
            & (F.bit_count(every) * (1 + similarity) <= total * (1 - similarity) + 1e-6)
            & (F.least("a.size", "b.size") >= similarity * F.greatest("a.size", "b.size") - 1e-9)
            & (F.bit_count(every.bitwiseXOR(high)) + F.bit_count(high) <= total - 2 * shared)
            & (F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at") % REMOVED) >= shared))


def similar(similarity: float) -> Column:
    """Whether the lines ``raw`` and ``raw_b`` have similar sets of words."""
    a, b = words_of(F.col("raw")), words_of(F.col("raw_b"))
    common = F.size(F.array_intersect(a, b))
    return common * (1 + similarity) >= similarity * (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))) - 1e-9


def verified(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """(doc, line) of each pair's later line, for stored pairs (doc, line, earlier) that really are that similar."""
    pairs = pairs.select("doc", "line", F.col("earlier.doc").alias("doc_b"), F.col("earlier.line").alias("line_b"))
    named = stored(pairs.select("doc", "line").union(pairs.select("doc_b", "line_b")).distinct(), "named-lines")
    holders = named.select("doc").distinct()
    if named.count() <= BROADCAST_LINES:
        named, holders = F.broadcast(named), F.broadcast(holders)
    raw = stored(lines_of(docs.join(holders, "doc", "left_semi")).join(named, ["doc", "line"], "left_semi"), "paired-lines")
    both = pairs.join(raw, ["doc", "line"]).join(raw.toDF("doc_b", "line_b", "raw_b"), ["doc_b", "line_b"])
    return stored(both.where(similar(similarity)).select("doc", "line").distinct(), "removed-lines")


def repeated_lines(docs: DataFrame, key: str, text: str, similarity: float = SIMILARITY) -> DataFrame:
    """(doc, line) of every line that an earlier one matches."""
    docs = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("doc"), F.col(text).alias("text"))
    place, columns = ["doc", "line"], ["doc", "line", "size", "every", "high"]
    known = stored(line_prefixes(docs, similarity), "line-prefixes")
    # Equal sets have equal sizes, maps and prefixes, so the smallest row is the first line.
    sets = stored(known.groupBy("set").agg(F.min(F.struct(*columns, "prefix")).alias("first")).select("set", "first.*"), "line-sets")
    copies = stored(known.select("set", *place).join(sets.select("set", *place), ["set", *place], "left_anti")
                    .select(*place).distinct(), "copied-lines")
    earlier = F.struct("b.doc", "b.line").alias("earlier")

    # Members of a large group share the more frequent words at the end of their prefixes.
    few = sets.select(*columns, F.explode(F.slice("prefix", F.greatest(F.lit(1), F.size("prefix") - 1), F.lit(2)))
                      .alias("word"))
    earliest = few.groupBy("word").agg(F.min(F.struct(*columns)).alias("b"))
    met = few.join(earliest, "word").select(
        F.struct(*columns, F.lit(0).alias("at")).alias("a"), F.struct("b.*", F.lit(0).alias("at")).alias("b"))
    removed = verified(stored(met.where(may_match(similarity)).select("a.doc", "a.line", earlier).distinct(),
                              "line-pairs"), docs, similarity)

    words = (sets.join(broadcast_if_few(removed).withColumn("removed", F.lit(True)), place, "left")
             .select(*columns, "removed", F.posexplode("prefix").alias("at", "word"))
             .select(*columns, "word", (F.col("at") + F.when(F.col("removed"), REMOVED).otherwise(0)).alias("at")))
    pairs = stored(words.alias("a").join(words.alias("b"), "word").where(may_match(similarity))
                   .select("a.doc", "a.line", earlier).distinct(), "line-pairs")
    # Most lines match the earliest candidate; only the others are compared with all of theirs.
    nearest = verified(pairs.groupBy(*place).agg(F.min("earlier").alias("earlier")), docs, similarity)
    others = verified(pairs.join(nearest, place, "left_anti"), docs, similarity)
    return copies.union(removed).union(nearest).union(others)


def without_repeated_lines(docs: DataFrame, key: str, text: str = "text", similarity: float = SIMILARITY,
                           count: str | None = "lines_removed") -> DataFrame:
    """All rows and columns of ``docs`` with the repeated lines taken out of ``text``.

    The column ``count`` tells how many lines a row has lost, in place of one of that name; None leaves it out.
    """
    # Stored, so that its size is known and the texts move only if there is too much to broadcast.
    gone = broadcast_if_few(stored(repeated_lines(docs.select(key, text), key, text, similarity)
                  .groupBy("doc").agg(F.collect_set("line").alias("gone")), "lines-by-document"))
    joined = docs.select(F.struct("*").alias("row")).join(gone, F.col(f"row.{key}") == F.col("doc"), "left")
    given = F.split(f"row.{text}", "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    return joined.withColumn("lines", F.when(F.col("gone").isNotNull(), given)).select(
        *(F.when(F.col("gone").isNull(), F.col(f"row.{text}")).otherwise(kept).alias(text) if c == text
          else F.col(f"row.`{c}`") for c in docs.columns if c != count),
        *([F.coalesce(F.size("gone"), F.lit(0)).alias(count)] if count else []))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one, and how many each has lost."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents"), "doc_id").select(
        "doc_id", "text", "lines_removed")
