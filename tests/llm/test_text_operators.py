"""Text operators on small tables, against brute force, the tokenizers' own libraries, and exact round trips.

All texts, addresses, numbers and damaged archives here are made up for the tests.
"""

import gzip
import os
import random
import re
import subprocess
import sys
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklens.llm import (
    decontaminate,
    fingerprints,
    language,
    neardups,
    packing,
    personal,
    repeats,
    tokens,
    urls,
    warc,
)

WORDS = [a + b for a in ("lo", "mi", "ta", "ru", "se", "ñu") for b in ("ka", "ven", "dor", "pi", "l")]
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, n_words string, spans int"  # extra columns with names of results


def words(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ids and texts with repeats, near copies, nulls, empty and long texts, and odd characters."""
    rng = random.Random(3)
    passage, long = words(rng, 45), words(rng, 9000)
    near = words(rng, 300).split()
    changed = [*near[:150], "other", *near[151:]]
    return [
        (1, f"{words(rng, 40)} {passage} {words(rng, 30)}"),
        (2, f"{words(rng, 10)}\n{passage}"),
        (3, None),
        (4, ""),
        (5, "  \t\n "),
        (6, long),
        (7, long),
        (8, " ".join(near)),
        (9, " ".join(changed)),
        (10, "la " * 200),
        (11, "*** && 123"),
        (12, f"{long} {passage}"),
        (13, "it's <|endoftext|> été, \U0001f600!"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*t, "x", 7) for t in texts], DOCS).repartition(3)


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_benchmark_passages_match_brute_force(spark, docs, texts):
    source = texts[5][1].split()
    items = [("a", " ".join(source[100:115]).upper().replace("Ñ", "ñ")), ("b", "La"), ("b", "La"), (None, " ".join(source[500:512])), ("c", None)]
    table = spark.createDataFrame(items, "item_id string, text string")
    form = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: form.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    patterns = [(i, w[k : k + 10]) for i, t in items for w in [split(t)] for k in range(max(1, len(w) - 9) if w else 0)]
    want = {}
    for doc, text in texts:
        own, hit, found = split(text), set(), set()
        for item, p in patterns:
            for k in range(len(own) - len(p) + 1):
                if own[k : k + len(p)] == p:
                    hit.update(range(k, k + len(p)))
                    found.add(item)
        want[doc] = (len(own), len(hit), sorted(found - {None}))
    for block_bytes in (1 << 20, 60):  # one automaton, and several
        got = decontaminate.find_passages(docs, table, block_bytes=block_bytes)
        assert "spans" in got.columns and got.columns.count("n_words") == 1
        assert by_id(got, "n_words", decontaminate.n_hit(), "items") == want
    passage = by_id(got, "passages")[6][0][0]
    assert texts[5][1][passage.start : passage.end].split() == source[100:115]
    assert all(n == 0 for _, n, _ in by_id(decontaminate.find_passages(docs, table.limit(0)), "n_words", decontaminate.n_hit(), "items").values())


def test_repeated_passages_match_brute_force(docs, texts):
    seen, want = set(), {}
    for doc, text in texts:
        own, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for k in range(len(own) - 19):
            key = tuple(own[k : k + 20])
            if key in seen:
                gone.update(range(k, k + 20))
            seen.add(key)
        want[doc] = (len(own), " ".join(w for k, w in enumerate(own) if k not in gone))
    assert by_id(repeats.remove_repeats(docs), "n_words", "kept") == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_repeats_of_rows_with_null_and_shared_ids(spark):
    text = words(random.Random(5), 30)
    rows = spark.createDataFrame([(None, text), (4, text), (4, text), (5, "short")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.kept) for r in repeats.remove_repeats(rows).collect())
    assert got == [(0, ""), (4, text), (4, text), (5, "short")]


def test_near_copies_share_a_class(docs, spark):
    classes = {doc: own for doc, (own,) in by_id(neardups.group_near_copies(docs), "class_id").items()}
    assert classes == {d: {7: 6, 9: 8, 12: 6}.get(d, d) for d in range(1, 14)}
    assert neardups.group_near_copies(docs.limit(0)).count() == 0
    no_id = spark.createDataFrame([(None, "one two three"), (2, "one two three")], "doc_id long, text string")
    assert sorted(map(str, neardups.group_near_copies(no_id).collect())) == [
        "Row(doc_id=2, class_id=2)",
        "Row(doc_id=None, class_id=None)",
    ]


def test_near_copies_are_found_among_texts_with_a_common_template(spark):
    """Most texts share only the template; a few have a near copy, which comes after all of them."""
    rng = random.Random(7)

    def own(n):
        return [f"{rng.getrandbits(40):x}" for _ in range(n)]

    template = own(300)
    texts = [template + own(50) for _ in range(120)]
    planted = [template + own(50) for _ in range(30)]
    texts += planted + [text[:-35] + own(35) for text in planted]
    bags = [neardups.shingles(" ".join(text).encode()) for text in texts]
    assert neardups.overlap(bags[0], bags[1]) < neardups.SIMILARITY < neardups.overlap(bags[120], bags[150])
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    classes = {doc: own for doc, (own,) in by_id(neardups.group_near_copies(table), "class_id").items()}
    assert classes == {i: i - 30 if i >= 150 else i for i in range(180)}


def test_possible_pairs_hold_all_near_copies_of_different_classes(spark):
    """One large class shares its rarest runs with members of others."""
    rng = random.Random(11)
    shared = [f"{rng.getrandbits(40):x}" for _ in range(100)]
    texts = [[*shared[: 100 - i % 30], *(f"{rng.getrandbits(40):x}" for _ in range(i % 30))] for i in range(90)]
    classes = [0 if i < 50 else rng.randrange(1, 5) for i in range(90)]
    crowd = [(i, " ".join(text), own) for i, (text, own) in enumerate(zip(texts, classes, strict=True))]
    found = neardups.possible_pairs(spark.createDataFrame(crowd, "id long, text string, class_id long"))
    pairs = {(r.leader, r.id) for r in found.collect()}
    bags = [neardups.shingles(text.encode()) for _, text, _ in crowd]
    near = {(i, j) for j in range(90) for i in range(j) if neardups.overlap(bags[i], bags[j]) >= neardups.SIMILARITY}
    assert {(i, j) for i, j in near if classes[i] != classes[j]} <= pairs
    assert all(classes[i] != classes[j] for i, j in pairs)


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(1)
    a = (np.arange(1, 150, dtype=np.uint64), rng.integers(1, 9, 149))
    b = (a[0][20:], np.maximum(1, a[1][20:] - 1))
    signatures = neardups.bag_minhash([a, b], 20_000)
    assert abs((signatures[0] == signatures[1]).mean() - neardups.overlap(a, b)) < 0.02


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(10, 30)] + [(i, 100) for i in range(101, 140)]
    got = dict(map(tuple, neardups.components(spark.createDataFrame(links, "id long, leader long")).collect()))
    assert got == {i: 10 for i in range(11, 31)} | {i: 100 for i in range(101, 140)}


def test_token_counts_match_the_library(docs, texts):
    own = Tokenizer.from_file(VOCABULARY)
    want = {d: (len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for d, t in texts}
    assert by_id(tokens.count_tokens(docs, VOCABULARY), "n_bytes", "n_tokens") == want


def test_words_and_pieces_have_the_tokens_of_whole_texts(monkeypatch):
    """Letters that leave accents behind, lone accents, scripts without spaces, and special tokens."""
    rng = random.Random(9)
    odd = ["\u0130", "\u0958", "\ufb2a", "e\u0301", "\u0301", "\u0338", "\u0131", "ß", "½", "\u212a", "Σ", "\u11a8", "\u3000", "\U0002ebf0"]
    parts = [*odd, *"aBé一がガ가7.!,'。<[ \n\t", "<|endoftext|>", "'s", "la la", " la"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(20_000)]
    with open(VOCABULARY, "rb") as file:
        known = tokens.Words(file.read())
    encode = known.encode
    monkeypatch.setattr(tokens, "KNOWN_BYTES", 10_000)
    for text, ids in zip(texts, encode(texts), strict=True):
        assert known.tokens(text) == tokens.as_bytes(ids), text
        cut = list(tokens.pieces(text, most=1))
        assert "".join(cut) == text and sum(encode(cut), []) == ids, text
    assert len(list(tokens.pieces("一が。" * 100, most=10))) > 20


def test_counts_leave_out_only_steps_that_change_nothing():
    """Texts made up for the test: plain, accented, decomposed, with control characters, odd spaces and special tokens."""
    rng = random.Random(11)
    plain = ["Word", "it's", "'Soft", "A", "7", "12", "!'s", "--", " ", "\n", "\t", "<|endoftext|>", "<|ENDOFTEXT|>", "<|"]
    composed = ["É", "ñu", "\u0130", "Σ", "一が", "\xa0", "\u3000", "\u2028", "\x85", "½", "。", "\U0001f600"]
    odd = ["e\u0301", "\u0301", "\u212a", "\x00", "\x0b", "\x1c", "\x7f", "\u11a8", "가"]
    kinds = [plain, plain + composed, plain + composed + odd, plain + odd]
    texts = ["", *("".join(rng.choices(kinds[i % 4], k=rng.randrange(1, 14))) for i in range(40_000))]
    with open(VOCABULARY, "rb") as file:
        content = file.read()
    counts = tokens.lengths(tokens.counter(".json", content), texts, ".json")
    for text, ids, count in zip(texts, tokens.encoder(".json", content)(texts), counts, strict=True):
        assert count == len(ids), text


def test_counting_plain_texts_takes_less_than_encoding_them():
    """The best of several turns each, in processor time of this process.  The text is made up for the test."""
    with open(VOCABULARY, "rb") as file:
        content = file.read()
    texts = ["Some words, then more words. " * 100] * 30

    def seconds(work):
        start = time.process_time()
        work(texts)
        return time.process_time() - start

    ways = tokens.encoder(".json", content), tokens.counter(".json", content)
    encoding, counting = map(min, zip(*(map(seconds, ways) for _ in range(15)), strict=True))
    assert counting < 0.8 * encoding, (counting, encoding)


def test_new_words_of_many_texts_are_encoded_together():
    """Texts made up for the test, each with words of its own."""
    texts = [f"word{i} {'abcdefghij'[i % 10] * (i + 1)}, <{i}>\n" for i in range(50)]
    with open(VOCABULARY, "rb") as file:
        known = tokens.Words(file.read())
    encode, calls = known.encode, []
    known.encode = lambda batch: calls.append(len(batch)) or encode(batch)
    found = known.tokens_of_all(texts)
    assert found == [tokens.as_bytes(ids) for ids in encode(texts)]
    assert len(calls) <= 2


def test_repeated_words_are_looked_up_once():
    """Texts made up for the test, of few words with and without marks."""

    class Counted(tokens.Words):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    texts = ["Some words, then more words.\nSome (more), words! " * 50, "", "more words: then some; " * 70]
    with open(VOCABULARY, "rb") as file:
        known = Counted(file.read())
    assert known.tokens_of_all(texts) == [tokens.as_bytes(ids) for ids in known.encode(texts)]
    assert known.looked_up < 50


def test_workers_keep_little_memory_after_looking_up_words():
    """In a process of its own, since others hold memory already.  The text is made up for the test."""
    code = f"""
from ticklens.llm import tokens
def held():
    with open("/proc/self/status") as file:
        return next(int(line.split()[1]) for line in file if line.startswith("RssAnon")) / 1024
known = tokens.Words(open({VOCABULARY!r}, "rb").read())
known.tokens("Some words.")
before = held()
for _ in range(3):
    known.tokens_of_all(["Some words, then more words. " * 1000] * 140)
print(held() - before)
"""
    root = Path(tokens.__file__).parents[2]
    run = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, check=True)
    assert float(run.stdout) < 20  # MB


def test_packed_pieces_rebuild_every_document(docs, texts):
    own = Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack(docs, VOCABULARY, length=512).orderBy("sequence_id", "offset").collect()
    at, rebuilt = 0, {}
    for p in pieces:
        assert (p.sequence_id, p.offset) == divmod(at, 512) and p.offset + p.length <= 512
        at += p.length
        rebuilt.setdefault(p.doc_id, {})[p.start] = np.frombuffer(p.ids, "<u4").tolist()
    for doc, text in texts:
        ids = [i for _, part in sorted(rebuilt[doc].items()) for i in part]
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    assert packing.pack(docs.limit(0), VOCABULARY).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    kinds = {"aa": ["kuta", "moru", "sil"], "bb": ["weth", "grind", "osk"], "cc": ["ñalé", "çion", "érà"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=rng.randrange(4, 200))), k) for i, k in enumerate(list(kinds) * 150)]
    table = spark.createDataFrame([*rows, (-1, None, "aa"), (-2, "12 ??", None)], "doc_id long, text string, lang string")
    network = language.train(table.where("doc_id % 4 != 0"))
    found = by_id(language.identify_languages(table, network), "lang_pred", "score")
    held_out = [found[i][0] == k for i, _, k in rows if i % 4 == 0]
    assert sum(held_out) / len(held_out) > 0.97
    assert found[-1] == found[-2] == ("und", 0.0)
    assert language.train(table.limit(0)) is None


def test_copies_do_not_crowd_others_out_of_the_training(spark):
    rows = [("kuta moru sil", "aa")] * 500 + [(f"weth grind {i}", "bb") for i in range(30)] + [(f"ñalé {i}", "cc") for i in range(30)]
    network = language.train(spark.createDataFrame(rows, "text string, lang string"), sample_rows=61)
    assert network.languages == ["aa", "bb", "cc"]


def test_personal_data_matches_the_plain_patterns():
    rng = random.Random(4)
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "+49 (30) 123-4567", "+", ".", "-", " ", "12", "007.0.0.1", "é", "\n"]
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    valid = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split("."))}
    valid |= {kind: personal.NUMBERS[kind][2] for kind in ("card", "phone")}
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        want = [(k, *m.span()) for k, form in plain.items() for m in re.finditer(form, text) if valid[k](m[0])]
        assert [s for s in personal.find_spans(text) if s[0] in plain] == want, text


def test_logins_of_any_length_are_found():
    login = "svc:" + "k3y" * 40  # made up for this test
    assert personal.masked(f"postgres://{login}@db:5432 and ftp://{login}") == f"postgres://[login]@db:5432 and ftp://{login}"


def test_masking_leaves_other_text_alone(spark):
    rows = [(1, "Mail jo@mail.example.com or token = 'abcdef0123456789'."), (2, "nothing here"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert by_id(personal.mask_personal_data(table), "text") == {
        1: ("Mail [email] or token = '[secret]'.",),
        2: ("nothing here",),
        3: (None,),
    }


def test_url_rules(spark):
    pages = [
        (1, "HTTP://WWW.Example.com/en/a?x#y"), (2, "http://m.example.com/en/"), (3, "http://a.net/es/x"), (4, "http://a.net"),
        (5, None), (6, "no scheme"), (7, "http://xexample.com/en/"), (8, "http://a.org/?://b.net/es/"),
    ]
    table = spark.createDataFrame(pages, "doc_id long, url string")
    rules = spark.createDataFrame(list(urls.RULES.items()), "key string, action string")
    assert by_id(urls.judge_urls(table, rules), "host", "path", "rule", "verdict") == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        2: ("m.example.com", "/en/", "example.com/en/", "block"),
        3: ("a.net", "/es/x", "net/es/", "block"),
        4: ("a.net", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("xexample.com", "/en/", "com/", "allow"),
        8: ("a.org", "/", None, "allow"),
    }


@pytest.mark.parametrize("limits", [{"BITS_PER_KEY": 2}, {"MOST_BYTES": 100}])
def test_cascade_is_exact_where_one_filter_is_not(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(urls, name, value)
    listed = spark.range(400).select(F.concat(F.lit("k"), "id").alias("key"))
    corpus = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = urls.build_cascade(listed, corpus)
    assert len(cascade.levels) > 2 and all(len(level.bits) <= urls.MOST_BYTES + 8 for level in cascade.levels)
    assert all((f"k{i}" in cascade) == (i < 400) for i in range(3000))


def test_random_urls_match_a_loop_over_the_rules(spark):
    rng = random.Random(12)
    host = lambda: ".".join(rng.choices(["a", "b", "com", "net"], k=rng.randrange(1, 4)))
    path = lambda: "".join(rng.choices(["/", "/x", "y/"], k=rng.randrange(3)))
    listed = {host() + rng.choice(["/", "/x", "/x/y/", ""]): rng.choice(["allow", "block"]) for _ in range(25)}
    pages = [(i, host(), path()) for i in range(400)]
    pages = [(i, h, p if p.startswith("/") or not p else f"/{p}") for i, h, p in pages]
    want = {}
    for i, h, p in pages:
        fits = []
        for key in listed:
            top, slash, rest = key.partition("/")
            if f".{h}".endswith(f".{top}") and p.startswith(slash + rest):
                fits.append(key)
        rule = max(fits, key=len, default=None)
        want[i] = (rule, listed.get(rule, "allow"), len(fits) > 1 and sorted(map(len, fits))[-2] == len(rule))
    table = spark.createDataFrame([(i, f"http://{h}{p}?q") for i, h, p in pages], "doc_id long, url string")
    rules = spark.createDataFrame(list(listed.items()), "key string, action string")
    found = by_id(urls.judge_urls(table, rules), "rule", "verdict")
    # Of two fitting rules of one length, either may count.
    assert all(found[i] == (rule, verdict) for i, (rule, verdict, tie) in want.items() if not tie)


def test_winnowing_keeps_a_hash_of_every_long_match():
    rng = random.Random(6)
    shared = "".join(rng.choices("abcdefgh ", k=fingerprints.GRAM + fingerprints.WINDOW - 1))
    for _ in range(50):
        a, b = ("".join(rng.choices("abcdefgh ", k=rng.randrange(90))) + shared + "xyz" * rng.randrange(9) for _ in "ab")
        one, other = fingerprints.winnowed(a), fingerprints.winnowed(b)
        assert set(one[0].tolist()) & set(other[0].tolist())
    assert len(fingerprints.winnowed("")[0]) == 0 and len(fingerprints.winnowed("ab")[0]) == 1
    # Among equal hashes, the rightmost of each window is kept.
    kept = fingerprints.winnowed("a" * 100)[1]
    assert kept.tolist() == list(range(fingerprints.WINDOW - 1, 100 - fingerprints.GRAM + 1))


def test_fingerprints_of_null_and_equal_texts(docs):
    found = fingerprints.add_fingerprints(docs, {"text": "marks"})
    marks = by_id(found, fingerprints.as_text("marks"))
    assert marks[3] == marks[4] == ("",) and marks[6] == marks[7]
    assert {r[0] for r in found.select(fingerprints.likeness("marks", "marks")).collect()} == {1.0}


def test_archives_give_back_every_page(spark, scratch):
    html = "<p>WARC/1.0\r\nño</p>\r\n\r\n"
    pages = [(1, "http://a/ b\r\n", html), (2, None, html), (3, "u", None), (4, "u", ""), (5, "u", "x"), (None, "u", "y")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, f"{scratch}/archives")
    records = warc.read_archives(spark, f"{scratch}/archives")
    assert records.where("problem IS NOT NULL").count() == 0
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(records).collect()}
    size = len(html.encode())
    assert got == {
        1: (size, "revisit", 2), 2: (size, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None),
        5: (1, "response", None), None: (1, "response", None),
    }
    assert records.where("record_id = 'urn:page:2'").first().payload.decode() == html


def test_archives_stay_below_the_wanted_size(spark, scratch):
    """Many small pages, then large ones, and one that is larger than an archive."""
    size = "CASE WHEN id < 2000 THEN 5 WHEN id = 2050 THEN 300000 ELSE 20000 END"
    table = spark.range(2100).selectExpr("id AS page_id", "'u' AS url", f"concat(id, repeat('x', {size})) AS html").coalesce(1)
    warc.write_archives(table, f"{scratch}/archives", archive_bytes=100_000)
    records = warc.read_archives(spark, f"{scratch}/archives")
    sizes = sorted(r[1] for r in records.groupBy("archive").agg(F.sum("length")).collect())
    assert records.where("problem IS NULL").count() == 2100 and sizes[-1] > 300_000 and sizes[-2] <= 100_100


def test_archived_pages_match_plain_counts(spark, scratch):
    rng = random.Random(13)
    pages = [(i, f"http://h/{i}", rng.choice([None, "", "a", "é", "long " * 9, str(i)])) for i in rng.sample(range(1000), 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    warc.write_archives(table, f"{scratch}/archives")
    found = warc.archived_pages(warc.read_archives(spark, f"{scratch}/archives"))
    last = {}
    for page, _, html in pages:
        last[html or ""] = max(page, last.get(html or "", 0))
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in found.collect()}
    assert got == {
        page: (len(t.encode()), "response" if last[t] == page else "revisit", None if last[t] == page else last[t])
        for page, _, html in pages
        for t in [html or ""]
    }


def test_damaged_archives_lose_only_the_damaged_records():
    plain = [warc.record(str(i), "u", f"text {i}", None).encode() + b"\r\n\r\n" for i in range(5)]
    packed = [gzip.compress(p) for p in plain]
    for parts in (plain, packed):
        hurt = bytearray(parts[2])
        hurt[len(hurt) // 2] ^= 0xFF
        data = b"".join([*parts[:2], bytes(hurt), b"noise", *parts[3:], parts[0][:40]])
        found = list(warc.salvage(data))
        ids = [f.head["warc-record-id"] for f in found if f.head]
        assert ids == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
        start = len(parts[0]) + len(parts[1])
        gaps = [(f.offset, f.end) for f in found if f.problem]
        assert gaps == [(start, start + len(hurt) + 5), (len(data) - 40, len(data))]
        assert [f.end for f in found[:-1]] == [f.offset for f in found[1:]]
