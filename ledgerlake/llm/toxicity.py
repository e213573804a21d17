"""Toxicity scores: gradient-boosted trees over a few dense features of a text, with isotonic calibration.

The lexicon is learned from the labelled texts: word stems with the log-odds of a text that has them being
toxic. Features are how dense and how strong such stems are, how many stand close to a second-person word, and
the rates of capitals, of strong punctuation and of words with signs or digits among their letters.

Labelled texts fall into ``FOLDS`` parts by their id. In training, a text's features use the lexicon of the
other parts, so a stem that it alone has says nothing about it. The trees learn from all parts but one, and
the calibration from that one. Without both labels, every text gets the share of toxic ones (0.5 without any
label). Null and empty texts have features of zero and are scored like any other.
"""

from __future__ import annotations

import re
from math import log

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import read_table, scan_texts
from ledgerlake.session import stored

FOLDS = 5
#: Labelled texts to learn from, about; of more, a hash of the id picks so many.
LABELLED = 20_000
#: Letters of a word that make its stem.
STEM = 8
#: A stem of the lexicon is in at least so many texts.
STEM_TEXTS = 3
#: Log-odds from which a stem counts as a hit, and how many words from a second-person word are close.
HIT, CLOSE = 2.5, 5
#: Second-person words in the languages of the corpus, lower-case.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti "
                          "usted ustedes vosotros".split())
FEATURES = ["hits", "hit_density", "weight_density", "strongest", "second_strongest", "near_you", "capitals",
            "punctuation", "obfuscation"]
TREES, DEPTH = 20, 3
#: From this score on, a text is predicted to be toxic.
THRESHOLD = 0.3

_CAPITALS, _MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?*#@$%"
_WORD = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(rb"[A-Za-z][0-9@$!*#]+[A-Za-z]")


def words_of(text: bytes) -> list[str]:
    return _WORD.findall(text.decode("utf-8", "replace").lower())


def learn_lexicon(labelled: DataFrame, text: str, label: str, fold: str) -> dict[str, tuple[float, ...]]:
    """Weight of each stem by part: learned from the texts outside part 0, 1, ...; the last from all texts."""
    def start():
        return lambda texts: [[sorted({w[:STEM] for w in words_of(t or b"")}) for t in texts]]

    counted = [F.count(F.when((F.col(fold) == f) & (F.col(label) == y), 1)).alias(f"n{f}_{y}")
               for f in range(FOLDS) for y in (0, 1)]
    totals = labelled.agg(*counted).first()
    n0, n1 = (sum(totals[y::2]) for y in (0, 1))
    odds = lambda toxic, clean, of1, of0: log((toxic + 0.5) / (of1 + 1)) - log((clean + 0.5) / (of0 + 1))
    toxic, clean = (sum((F.col(f"n{f}_{y}") for f in range(FOLDS)), F.lit(0)) for y in (1, 0))

    def without(f: int | None) -> Column:
        """The log-odds of a stem without the texts of part f."""
        texts = [(clean, n0), (toxic, n1)] if f is None else [
            (all_texts - F.col(f"n{f}_{y}"), n - totals[2 * f + y]) for y, (all_texts, n) in enumerate([(clean, n0), (toxic, n1)])]
        return F.log((texts[1][0] + 0.5) / (texts[1][1] + 1)) - F.log((texts[0][0] + 0.5) / (texts[0][1] + 1))

    # Only stems that can be a hit; the labelled texts, of which there is a bounded sample, hold no more than so many.
    can_hit = F.greatest(*(without(f) for f in [*range(FOLDS), None])) >= HIT
    stems = (scan_texts(labelled, text, [label, fold], "stems array<string>", start)
             .select(label, fold, F.explode("stems").alias("stem")).groupBy("stem").agg(*counted)
             .where((toxic + clean >= STEM_TEXTS) & can_hit).collect())
    lexicon = {}
    for row in stems:
        own, weights = row[1:], []
        for f in [*range(FOLDS), None]:
            less = lambda counts, y: sum(counts[y::2]) - (0 if f is None else counts[2 * f + y])
            weights.append(odds(less(own, 1), less(own, 0), less(totals, 1), less(totals, 0)))
        lexicon[row.stem] = tuple(weights)
    return lexicon


def features_of(text: bytes, weights: dict[str, float]) -> list[float]:
    words = words_of(text)
    n, size = max(1, len(words)), max(1, len(text))
    stems = [w[:STEM] for w in words]
    strong = {s for s in set(stems).intersection(weights) if weights[s] >= HIT}
    places = [i for i, s in enumerate(stems) if s in strong] if strong else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - CLOSE):i + CLOSE + 1]) for i in places)
    top = [*sorted((weights[s] for s in strong), reverse=True)[:2], 0.0, 0.0]
    rate = lambda signs: (len(text) - len(text.translate(None, signs))) / size
    return [float(len(places)), len(places) / n, sum(weights[stems[i]] for i in places) / n, top[0], top[1],
            near / max(1, len(places)), rate(_CAPITALS), rate(_MARKS), len(_OBFUSCATED.findall(text)) / n]


def text_features(docs: DataFrame, text: str, keep: list[str], lexicon: dict, part: str | None = None) -> DataFrame:
    """``keep`` and the features; a row's weights are those learned without its part, if ``part`` names one."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # stems of a bounded sample

    def start():
        tables = [{s: w[f] for s, w in shared.value.items() if w[f] >= HIT} for f in range(FOLDS + 1)]
        return lambda texts, parts=None: [[features_of(t or b"", tables[FOLDS if f is None else f])
                                           for t, f in zip(texts, parts or [None] * len(texts))]]

    found = scan_texts(docs, text, keep, "found array<double>", start, part)
    return found.select(*keep, *(F.col("found")[i].alias(f) for i, f in enumerate(FEATURES)))


class Scorer:
    """What training gives: the lexicon, the trees and the calibration; or one constant score."""

    def __init__(self, labelled: DataFrame, text: str, label: str, key: str):
        part = F.pmod(F.xxhash64(F.lit("part"), key), F.lit(FOLDS)).cast("int")
        rows = labelled.where(F.col(label).isin(0, 1)).select(
            F.col(text).alias("text"), F.col(label).cast("int").alias("label"), part.alias("part"))
        counts = {(r.label, r.first): r.n for r in
                  rows.groupBy("label", (F.col("part") == 0).alias("first")).agg(F.count("*").alias("n")).collect()}
        toxic, n = (sum(c for (y, _), c in counts.items() if y in of) for of in ((1,), (0, 1)))
        self.constant = None if 0 < toxic < n else toxic / n if n else 0.5
        if self.constant is not None:
            return
        self.lexicon = learn_lexicon(rows, "text", "label", "part")
        known = stored(text_features(rows, "text", ["label", "part"], self.lexicon, "part"), "toxicity-features")
        known = self._vectors(known)
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, featuresCol="features", labelCol="label")
        apart = all((y, True) in counts and (y, False) in counts for y in (0, 1))
        self.trees = trees.fit(known.where("part > 0") if apart else known)
        raw = self._raw(known.where("part = 0") if apart else known)
        self.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(raw)

    @staticmethod
    def _vectors(rows: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    def _raw(self, rows: DataFrame) -> DataFrame:
        return (self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
                .drop("rawPrediction", "probability", "prediction"))

    def score(self, docs: DataFrame, text: str, key: str) -> DataFrame:
        """(key, score) for every row; a higher score makes label 1 likelier."""
        if self.constant is not None:
            return docs.select(key, F.lit(float(self.constant)).alias("score"))
        rows = text_features(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", ["key"],
                             self.lexicon)
        found = self.calibration.transform(self._raw(self._vectors(rows)))
        # The calibration has steps; within one, the order of the trees' scores stays.
        score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.999 * F.col("score") + 0.001 * F.col("raw")))
        return found.select(F.col("key").alias(key), score.alias("score"))


def held_out(key: str) -> Column:
    """A quarter of the documents, by their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the calibrated probability of being toxic, learned from labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = (read_table(spark, tables_dir, "labels").select("doc_id", "toxic").distinct()
              .where(~held_out("doc_id") & F.col("toxic").isNotNull()))
    share = min(1.0, LABELLED / max(1, labels.count()))
    learned = labels.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    # About LABELLED rows at most, so they go to the texts and not the texts to them.
    scorer = Scorer(docs.join(F.broadcast(learned), "doc_id"), "text", "toxic", "doc_id")
    return scorer.score(docs, "text", "doc_id").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
