"""Quality rules for texts, kept as a ledger: measure once, decide as often as policies change.

Every text is measured a single time, and each rule it fails sets one bit of
``failures``.  A policy is a set of rules, so applying one, comparing several,
or asking what a rule costs are bitwise steps over the stored ledger and never
read the texts again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.batches import add_columns, read
from ticklens.llm.hashing import run_hashes, word_hashes

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))
#: Words in a window that counts as repeated if the text holds it twice.
PHRASE = 3
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_capitals long, n_small long, "
    "n_lines long, n_dup_lines long, n_repeat_words long"
)

#: What makes a text fail each rule.  A rule's place is its bit in stored ledgers, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capitals > n_capitals + n_small",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
}

#: Rules of each policy, by version.  Versions stay as they are, so earlier decisions can be made again.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "prose-1": ("few_words", "repeated_phrases", "symbols", "capitals"),
    "prose-2": tuple(RULES),
}


def measured(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of a text.

    Words are what white space of ASCII parts.  A line counts if it has a word,
    and as repeated if it equals an earlier one.  Repeated words are those in
    any window of three words that the text holds twice or more.
    """
    data = text.encode()
    words = data.split()
    without = lambda marks: len(data) - len(data.translate(None, marks))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = run_hashes(word_hashes(words), PHRASE)
    repeated = 0
    if len(windows):
        _, kind, times = np.unique(windows, return_inverse=True, return_counts=True)
        twice, covered = times[kind] > 1, np.zeros(len(words), bool)
        for i in range(PHRASE):
            covered[i : i + len(twice)] |= twice
        repeated = int(covered.sum())
    sizes = (len(words), len(text) - without(SPACES), without(SYMBOLS), without(CAPITALS), without(SMALL))
    return (*sizes, len(lines), len(lines) - len(set(lines)), repeated)


def mask(policy: str) -> int:
    """The bits of all rules in a policy."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def add_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with their measures and, as ``failures``, a bit for each rule that their text fails.

    A null text has no words.  Columns of ``docs`` stay, except any named like a
    result.
    """

    def compute(part):
        return list(zip(*(measured(value.as_py() or "") for value in part.column(text)), strict=True))

    found = add_columns(docs, text, MEASURES, lambda: compute)
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    return found.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def passes(policy: str) -> F.Column:
    """Whether a row of a ledger fails none of a policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(ledger: DataFrame) -> DataFrame:
    """What each rule of each policy does: texts it fails, and those (``only``) that no other rule of the policy fails.

    Dropping the rule from the policy would keep the latter.  Texts are first
    counted by their set of failures, of which there are few, however many texts
    there are.
    """
    sets = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    rules = [(policy, rule, 1 << list(RULES).index(rule), mask(policy)) for policy, own in POLICIES.items() for rule in own]
    each = F.explode(F.array(*(F.struct(*map(F.lit, row)) for row in rules)))
    rows = sets.select("n", "failures", each.alias("r")).select("n", "failures", *(F.col(f"r.col{i}") for i in range(1, 5)))
    rows = rows.toDF("n", "failures", "policy", "rule", "bit", "mask")
    hit = F.col("failures").bitwiseAND(F.col("mask"))
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    fails = count(hit.bitwiseAND(F.col("bit")) != 0).alias("fails")
    return rows.groupBy("policy", "rule").agg(fails, count(hit == F.col("bit")).alias("only"))


def judged_documents(spark: SparkSession, folder: str, policy: str = "prose-1") -> DataFrame:
    """Every document's measures, whether it fails the base rules, and whether the policy keeps it."""
    ledger = add_ledger(read(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes(policy)).alias("kept"),
        "failures",
    )
