"""Text quality by a sparse ensemble of rules that are read off decision trees."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import stored

#: Labelled documents from which a model is learned at most, drawn by a hash of their id.
TRAINING_ROWS = 50_000
TREES, DEPTH, PENALTY, SEED = 20, 3, 0.001, 42

_SPACE = r"[\x20\x09-\x0D]+"


class Rule(NamedTuple):
    """Conditions that all must hold: statistic, whether it exceeds the limit, limit."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self, statistic: Callable[[str], Column] = F.col) -> Column:
        holds = F.lit(True)
        for name, above, limit in self.conditions:
            holds = holds & (statistic(name) > limit if above else statistic(name) <= limit)
        return holds


class QualityModel(NamedTuple):
    """Weights of the rules that the lasso left, and the intercept."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self, statistic: Callable[[str], Column] = F.col) -> Column:
        """The probability of good quality; ``statistic`` gives the column of a name."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.column(statistic), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def statistics(text: Column) -> Column:
    """Shares that describe how a text is written, not what it says; 0 where there is no text.

    A struct. The text is split into words and lines once for all of its fields.
    """

    def measure(x: Column) -> Column:
        text, n_words, n_lines = x["text"], x["n_words"], x["n_lines"]
        chars = F.greatest(F.char_length(text), F.lit(1))

        def share(pattern: str, of: Column) -> Column:
            return F.regexp_count(text, F.lit(pattern)) / of

        return F.struct(
            F.log1p(n_words.cast("double")).alias("log_words"),
            (F.char_length(text) / n_words).alias("word_length"),
            (x["n_new_words"] / n_words).alias("new_words"),
            (x["n_new_lines"] / n_lines).alias("new_lines"),
            (n_words / n_lines).alias("line_words"),
            share("[A-Z]", chars).alias("capitals"),
            share("[0-9]", chars).alias("digits"),
            share(r"[.?]", n_words).alias("stops"),
            share("!", n_words).alias("exclamations"),
            share(r"[#*$%&|<>=~^_{}\[\]\\]", n_words).alias("symbols"),
            (x["n_same_again"] / n_words).alias("same_again"))

    def count(x: Column) -> Column:
        words, lines = x["words"], x["lines"]
        # A word equal to the one before it, counted in the split words.
        again = F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)) & (w != ""))
        return F.struct(x["text"].alias("text"), F.size(words).alias("n_words"), F.size(lines).alias("n_lines"),
                        F.size(F.array_distinct(words)).alias("n_new_words"),
                        F.size(F.array_distinct(lines)).alias("n_new_lines"), F.size(again).alias("n_same_again"))

    text = F.coalesce(text.cast("string"), F.lit(""))
    parts = F.struct(text.alias("text"), F.split(text, _SPACE).alias("words"), F.split(text, "\n").alias("lines"))
    return _once(_once(parts, count), measure)


def _paths(node, names: list[str], conditions: tuple = ()) -> list[Rule]:
    """A rule for each node below the root of a fitted tree."""
    found = [Rule(conditions)] if conditions else []
    if node.subtreeDepth() > 0:
        name, limit = names[node.split().featureIndex()], node.split().threshold()
        found += _paths(node.leftChild(), names, (*conditions, (name, False, limit)))
        found += _paths(node.rightChild(), names, (*conditions, (name, True, limit)))
    return found


def fit_quality(examples: DataFrame) -> QualityModel:
    """Learn from ``examples``: the columns of ``statistics`` and ``label`` (1: good, 0: bad).

    Trees of a random forest split the statistics; each way from a root to a node becomes a rule. A
    logistic regression with lasso penalty then weighs the rules and drops most of them. Without
    both labels the model has no rules and scores the share of good examples (0.5 without any).
    """
    names = [c for c in examples.columns if c != "label"]
    vectors = stored(examples.select(F.col("label").cast("double").alias("label"),
                                     array_to_vector(F.array(*(F.col(c).cast("double") for c in names))).alias("features"),
                                     *names), "quality-examples")
    counts = {int(r["label"]): r["count"] for r in vectors.groupBy("label").count().collect()}
    if len(counts) < 2:
        good = min(max(sum(k * n for k, n in counts.items()) / max(sum(counts.values()), 1), 1e-6), 1 - 1e-6) if counts else 0.5
        return QualityModel((), math.log(good / (1 - good)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=SEED).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), names)})
    # Numbered columns would be slow with hundreds of rules; one array holds them all.
    hits = stored(vectors.select("label", F.array(*(r.column().cast("double") for r in rules)).alias("hits")), "rule-hits") \
        .select("label", array_to_vector("hits").alias("features"))
    fitted = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=50).fit(hits)
    weights = zip(rules, fitted.coefficients.toArray().tolist())
    return QualityModel(tuple((r, w) for r, w in weights if abs(w) > 1e-9), fitted.intercept)


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id and label of the documents to learn from: labelled and not held out.

    ``labels`` has doc_id and quality. Rows with a null id or label are left out and repeated ones
    count once. With more than ``most_rows``, about that many are drawn by a hash of doc_id, so the
    result is small enough to broadcast.
    """
    labels = labels.where("quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                        F.col("quality").alias("label")) \
        .where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).distinct()
    share = min(1.0, most_rows / max(labels.count(), 1))
    return labels.where(F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1_000_000)) < int(share * 1_000_000))


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher: better) and predicted (1 from ``least`` on).

    Scores depend on the text's statistics alone. A null or empty text is scored like any other;
    rows that repeat get equal scores; an empty table gives no rows.
    """
    measured = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), statistics(F.col("text")).alias("of"))
                      .select("doc_id", "of.*"), "text-statistics")
    model = fit_quality(measured.join(F.broadcast(training_labels(labels)), "doc_id").drop("doc_id"))
    return measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score")) \
        .withColumn("predicted", (F.col("score") >= least).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``.

    Only the texts to learn from are measured for the model, which is then one expression over
    the text. Null and empty texts are scored like any other.
    """
    examples = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .join(F.broadcast(training_labels(labels)), "doc_id")
    model = fit_quality(examples.select("label", statistics(F.col("text")).alias("of")).select("label", "of.*"))
    return docs.where(_once(statistics(F.col("text")), lambda x: model.score(lambda name: x[name])) >= least)
