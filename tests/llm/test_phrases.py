"""Phrase mining against plain counts of every phrase."""

import random
import re
from collections import Counter

import pytest

from ticklens.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    often = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
    out = {}
    for (lang, phrase), a in often.items():
        longer = (n for (other, q), n in often.items() if other == lang and len(q) > len(phrase) and inside(phrase, q))
        if any(100 * n >= 80 * a for n in longer):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, own in out.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["La", "mi", "ñu", "\U0001f600", "é", "x y", "(ta)", "\x1c", "."]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) + rng.choice(["", "!", "\r\n", "\t. ."]) for _ in range(150)]
    copied = " ".join(rng.choices(words, k=400))
    texts += [None, "", " \t", "...", "la " * 9000, "x" * 5000, *[copied] * 12, *[f"start {copied}" for _ in range(9)]]
    return [(text, rng.choice(["aa", "bb", None])) for text in texts]


@pytest.mark.parametrize("most_bits", [64, phrases.MOST_BITS])  # a filter that is too full, and one with room
def test_phrases_match_plain_counts(spark, rows, monkeypatch, most_bits):
    found = [c for text, _ in rows if text for c in phrases.chunks(text.encode())]
    assert len(found) > len(set(found))
    monkeypatch.setattr(phrases, "MOST_BITS", most_bits)
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("text", "lang", "1 AS n", "'z' AS phrase")
    got = phrases.collocations(docs.repartition(5), least=5, top=25)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 25)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_long_runs_without_a_start_are_cut(monkeypatch):
    monkeypatch.setattr(phrases, "MOST_WORDS", 10)
    monkeypatch.setattr(phrases, "SPACING", 1 << 62)
    found = list(phrases.chunks(b"a b c d e f g h i j k l m"))
    assert found == [(b"a b c d e f g h i j k l m", 10), (b"k l m . . .", 3)]
