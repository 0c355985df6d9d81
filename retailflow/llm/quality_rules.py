"""Quality rules as a ledger of failure bits, which policies and ablations read afterwards."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


class Rule(NamedTuple):
    """Fails a document if ``fails`` holds. The place in ``RULES`` is the bit, so rules are only
    ever added at the end."""

    name: str
    fails: Column


class Policy(NamedTuple):
    """The rules that a version of the policy enforces."""

    version: int
    rules: tuple[str, ...]


def rules() -> list[Rule]:
    """All rules, over the columns of ``measure``."""
    n = F.greatest("n_words", F.lit(1))
    mean = F.col("word_chars") / n
    return [
        Rule("few_words", F.col("n_words") < 50),
        Rule("repeated_words", 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        Rule("many_symbols", F.col("n_symbols") > 0.1 * n),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        Rule("short_words", mean < 3),
        Rule("long_words", mean > 12),
        Rule("capitals", F.col("n_capitals") > 0.3 * F.greatest("word_chars", F.lit(1))),
        Rule("exclamations", F.col("n_exclamations") > 0.1 * n),
    ]


#: Fails every document that is too short or mostly repetition, whatever the policy.
BASE_RULES = ("few_words", "repeated_words")
POLICIES = [
    Policy(1, (*BASE_RULES, "many_symbols", "repeated_lines")),
    Policy(2, (*BASE_RULES, "many_symbols", "repeated_lines", "short_words", "long_words", "capitals", "exclamations")),
]


def mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    places = {rule.name: k for k, rule in enumerate(rules())}
    return sum(1 << places[name] for name in names)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements of each text, which the rules compare with their limits."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Each step names what the next one refers to several times, so that it is computed once.
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        F.array_remove(F.split(text, SPACE), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclamations"),
        # Windows of three words by their hash; equal ones come to lie side by side.
        F.sort_array(F.slice(F.transform("words", lambda w, i: F.struct(
            F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("window"), i.alias("at"))),
            F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))).alias("windows"))

    def repeats(x: Column, i: Column) -> Column:
        same = [F.coalesce(x["window"] == F.get("windows", i + k)["window"], F.lit(False)) for k in (-1, 1)]
        return same[0] | same[1]

    places = counted.withColumn("places", F.sort_array(F.transform(F.filter("windows", repeats), lambda x: x["at"]))) \
        .drop("windows")
    # A repeated window adds its words up to the next repeated one.
    added = F.transform("places", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - at, F.lit(3))))
    return places.withColumn("n_repeat_words", F.aggregate(added, F.lit(0).cast("long"), lambda a, b: a + b)).drop("places")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Every rule's verdict on each document: the measurements and ``failures``, one bit a rule.

    The rules are evaluated once; which of them matter is decided later, by ``apply_policy``. A null
    or empty text has no words and fails ``few_words``. Rows that repeat are judged alike.
    """
    bits = [F.when(rule.fails, F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(rules())]
    return measure(docs).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def failed(names: tuple[str, ...]) -> Column:
    return F.col("failures").bitwiseAND(F.lit(mask(names))) != 0


def apply_policy(ledger: DataFrame, policy: Policy = POLICIES[-1]) -> DataFrame:
    """The ledger with ``kept``: whether a document passes all rules of the policy."""
    return ledger.withColumn("kept", ~failed(policy.rules)).withColumn("policy", F.lit(policy.version))


def ablations(ledger: DataFrame, policies: list[Policy] | None = None) -> DataFrame:
    """For each policy and each of its rules: documents the rule fails, and those that only this
    rule fails, which the policy would keep without it.

    Documents are first counted by their failure bits, of which there are few combinations, so no
    text is judged again.
    """
    checks = [(p.version, name, mask(p.rules), mask((name,))) for p in policies or POLICIES for name in p.rules]
    table = ledger.sparkSession.createDataFrame(checks, "policy int, rule string, all_bits long, rule_bit long")
    combinations = ledger.groupBy("failures").count()
    hit = F.col("failures").bitwiseAND(F.col("all_bits"))
    return combinations.join(F.broadcast(table), hit.bitwiseAND(F.col("rule_bit")) != 0) \
        .groupBy("policy", "rule").agg(F.sum("count").alias("failed"),
                                       F.sum(F.when(hit == F.col("rule_bit"), F.col("count")).otherwise(0)).alias("only_this"))
