"""Quality rules against plain counts, and what policies and ablations make of the ledger."""

import random
import re
from collections import Counter

from ticklens.llm import rules


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    again = sum(line in lines[:i] for i, line in enumerate(lines))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, again, len(repeated)


def test_measures_match_plain_counts():
    rng = random.Random(1)
    parts = ["la", "ñu", " ", "#", "la mi ta", "\n", "\r\n", "\x1c", "\t", " ", "A", "\U0001f600", "<b>"]
    for _ in range(2000):
        text = " ".join(rng.choices(parts, k=rng.randrange(30)))
        n_words, word_chars, n_symbols, _, _, _, n_dup_lines, n_repeat_words = rules.measured(text)
        assert (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) == plain(text), text


def test_ledger_policies_and_ablations(spark):
    rng = random.Random(2)
    prose = " ".join(f"w{rng.randrange(10**6)}" for _ in range(80))
    texts = [prose, prose.replace("w", "W"), prose.replace(" ", " | "), "one two", None, "", "la " * 60, "## " * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    ledger = rules.add_ledger(docs)
    assert ledger.columns.count("n_words") == 1
    names = list(rules.RULES)
    failed = {r.doc_id: {n for i, n in enumerate(names) if r.failures >> i & 1} for r in ledger.collect()}
    assert failed == {
        0: set(), 1: {"capitals"}, 2: {"symbols"}, 3: {"few_words"}, 4: {"few_words"}, 5: {"few_words"},
        6: {"repeated_phrases"}, 7: {"few_words", "repeated_phrases", "symbols", "short_words"} - {"short_words"},
    }
    for policy, own in rules.POLICIES.items():
        kept = {r.doc_id for r in ledger.where(rules.passes(policy)).collect()}
        assert kept == {doc for doc, bad in failed.items() if not bad & set(own)}
        got = {r.rule: (r.fails, r.only) for r in rules.ablations(ledger).where(f"policy = '{policy}'").collect()}
        bad = [f & set(own) for f in failed.values()]
        assert got == {rule: (sum(rule in b for b in bad), bad.count({rule})) for rule in own}
    assert rules.ablations(rules.add_ledger(docs.limit(0))).count() == 0
