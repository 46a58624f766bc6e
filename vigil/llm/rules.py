"""Quality rules as a ledger: measure once, store which rules fail, decide later.

``ledger`` evaluates every rule on every document in one pass and stores the measurements
with one failure bit a rule. A policy is a named set of rules; ``apply_policy`` decides
from the bits alone, so a new policy needs no new pass over the texts. ``ablation``
counts, also from the bits, what each rule of a policy removes by itself.

Everything is a built-in Spark expression on one row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text_columns import documents, text_or_empty, unused

_SPACE = r"[\x20\x09-\x0D]+"

# Each rule fails where its condition on the measurements holds. The place of a rule is its
# bit in stored ledgers, so new rules go to the end.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
}
# Policies by version. A published version never changes.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "2025-1": ("few_words", "repeated_words", "symbols", "repeated_lines", "short_words", "long_words"),
}


def policy_mask(version: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside runs of three that occur at least twice in the array."""

    def covered(runs: Column) -> Column:
        # Sorted by hash, equal runs are neighbours.
        def repeats(run: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(runs, i - 1)["run"] == run["run"])
            return F.coalesce(before, F.lit(False)) | F.coalesce(F.get(runs, i + 1)["run"] == run["run"], F.lit(False))

        places = F.sort_array(F.transform(F.filter(runs, repeats), lambda run: run["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda done, at: F.struct((done["n"] + F.least(F.lit(3), at + 3 - done["end"])).alias("n"), (at + 3).alias("end")), lambda done: done["n"])

    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("run"), i.alias("at")))

    return F.when(F.size(words) >= 4, _let(words, lambda w: _let(F.sort_array(runs(w)), covered))).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with the measurements of its texts as long columns; a column of the same name is replaced.

    A null or empty text has zeros.

    n_words and word_chars (characters in words), n_symbols (of ``#*$%&|<>``), n_lines (with
    a word), n_dup_lines (equal to an earlier one) and n_repeat_words (in runs of three
    words that occur again).
    """
    whole = text_or_empty(text)
    words = F.array_remove(F.split(whole, _SPACE), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_word, by_line = unused(docs, "by_word"), unused(docs, "by_line")
    found = {
        "word_chars": F.char_length(F.regexp_replace(whole, _SPACE, "")),
        "n_symbols": F.char_length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")),
        by_word: _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))),
        by_line: _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))),
    }
    measured = docs.withColumns(found)
    return measured.withColumns(
        {
            "n_words": F.col(f"{by_word}.n").cast("long"),
            "word_chars": F.col("word_chars").cast("long"),
            "n_symbols": F.col("n_symbols").cast("long"),
            "n_lines": F.col(f"{by_line}.n").cast("long"),
            "n_dup_lines": F.col(f"{by_line}.repeated").cast("long"),
            "n_repeat_words": F.col(f"{by_word}.repeated").cast("long"),
        }
    ).drop(by_word, by_line)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with its measurements and ``failures``, in which bit k says that rule k fails."""
    bits = [F.when(fails(), F.lit(1 << k)).otherwise(0).cast("long") for k, fails in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs, text).withColumn("failures", failures)


def fails_policy(version: str) -> Column:
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version)).cast("long")) != 0


def apply_policy(rows: DataFrame, version: str) -> DataFrame:
    """A ledger with ``kept``: no rule of the policy fails."""
    return rows.withColumn("kept", ~fails_policy(version))


def ablation(rows: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that only it removes. An empty ledger gives zeros."""
    mask = policy_mask(version)
    failures = F.col("failures").bitwiseAND(F.lit(mask).cast("long"))
    patterns = rows.groupBy(failures.alias("failures")).count()
    bits = [(rule, 1 << list(RULES).index(rule)) for rule in POLICIES[version]]
    sums = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("failures").bitwiseAND(F.lit(bit).cast("long")) != 0, F.col("count"))), F.lit(0)).alias("failing"),
            F.coalesce(F.sum(F.when(F.col("failures") == bit, F.col("count"))), F.lit(0)).alias("only_this"),
        )
        for rule, bit in bits
    ]
    return patterns.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of the current policy for every document."""
    rows = apply_policy(ledger(documents(spark, data_dir).select("doc_id", "text")), "2025-1")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", fails_policy("base").alias("base_failed"), "kept", "failures")
