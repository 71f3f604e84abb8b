"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy is only a bit mask: documents can be
judged by any version of it, and each rule's own effect counted, without
reading a text again.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.scratch import read

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rule name: SQL condition under which a document fails it.  Bits follow this order; add new rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 and 2 * n_dup_lines > n_lines",
    "shouting": "3 * n_exclamations > n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
}
#: Policy version: rules that reject a document.
POLICIES = {
    1: ["few_words", "repeated_passages"],
    2: list(RULES),
}


def mask(rules: list[str]) -> int:
    """The bits of these rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _count(text: Column, characters: str) -> Column:
    """How often any of these characters occurs."""
    return sum((F.length(text) - F.length(F.replace(text, F.lit(c), F.lit("")))) for c in characters)


def _replaced(text: Column, characters: str, by: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, measurements, and ``failures`` with one bit per failed rule.

    Words are runs of characters other than ASCII white space.  n_dup_lines
    counts lines with a word that equal an earlier line, n_repeat_words the
    words inside five-word windows that the text holds twice or more.  A null
    text counts as empty.  Each row is measured by itself, so repeated rows and
    ties need no rule; columns other than doc_id and text are not read.
    """
    text = F.coalesce("text", F.lit(""))
    blank = " \t\n\x0b\x0c\r"
    base = docs.select("doc_id", text.alias("_text")).select(
        "doc_id",
        F.array_remove(F.split(_replaced(F.col("_text"), blank[1:], " "), " "), "").alias("_words"),
        F.length(_replaced(F.col("_text"), blank, "")).cast("long").alias("word_chars"),
        _count(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        _count(F.col("_text"), "!").cast("long").alias("n_exclamations"),
        F.filter(F.split("_text", "\n", -1), lambda x: F.trim(_replaced(x, blank[1:], " ")) != "").alias("_lines"))
    at = F.sequence(F.lit(0), F.size("_words") - WINDOW)
    windows = F.when(F.size("_words") > WINDOW, F.transform(at, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])))
    base = base.withColumn("_windows", windows)
    # Only texts with a repeated window are sorted to find where.
    order = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                   F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    base = base.withColumn("_order", order)
    hash_at = lambda k: F.get("_order", k)["h"]
    again = F.filter("_order", lambda x, k: (F.coalesce(hash_at(k - 1) == x["h"], F.lit(False))) | F.coalesce(hash_at(k + 1) == x["h"], F.lit(False)))
    places = F.sort_array(F.transform(again, lambda x: x["i"]))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                          lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n"), (i + WINDOW).alias("end")),
                          lambda s: s["n"])
    measured = base.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"), "n_exclamations")
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)) for k, condition in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: int) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it
    rejects, which would be kept without it."""
    failed = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = []
    for rule in POLICIES[policy]:
        bit = F.lit(mask([rule]))
        counts.append(F.struct(F.lit(rule).alias("rule"), F.count_if(failed.bitwiseAND(bit) != 0).alias("n_failed"),
                               F.count_if(failed == bit).alias("n_only")))
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of every document with the base verdict and the current policy's."""
    ledger = rule_ledger(read(spark, root, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(1)).alias("base_failed"), passes(2).alias("kept"), "failures")
