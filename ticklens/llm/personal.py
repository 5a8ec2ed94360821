"""Find and mask personal data: mail addresses, network addresses, card and phone numbers, keys and accounts.

An Aho-Corasick automaton finds the places where personal data can be: at-signs,
plus signs, digits, schemes and words such as "token" or "account".  Around each
place a parser of its kind takes in the characters that such data can hold, and
checks what it finds there.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.batches import add_columns, read

#: Kinds with a fixed form, in the order of the results.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret", "account")
SPANS = "spans array<struct<kind:string,start:long,end:long>>"

DIGITS = "0123456789"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def only_digits(found: str) -> str:
    return re.sub(r"[^0-9]", "", found)


LOCAL_PART = frozenset(LETTERS + DIGITS + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

#: Per kind made of digits: all characters it can hold, its pattern, and the check of what matches.
#: A match never leaves a run of such characters, so searching the run gives what searching the text would.
NUMBERS: dict[str, tuple[frozenset, re.Pattern, Callable[[str], bool]]] = {
    "ip": (
        frozenset(DIGITS + "."),
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda found: all(len(p) <= 3 and int(p or 0) <= 255 for p in re.split(r"\.0*", "." + found)[1:]),
    ),
    "card": (
        frozenset(DIGITS + " -"),
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda found: 16 <= len(d := only_digits(found)) <= 19 and luhn(d),
    ),
    "phone": (
        frozenset(DIGITS + "+ ().-"),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 8 <= len(only_digits(found)) <= 15,
    ),
}

#: Kinds named by what stands before them: the cues, and what may follow; its first group is the data.
CUED: dict[str, tuple[tuple[str, ...], re.Pattern]] = {
    "login": (("://",), re.compile(r"([^\s/@:]++:[^\s/@]++)@")),
    "secret": (
        ("token", "secret", "password", "api_key", "apikey"),
        re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9_+/=-]{12,})"""),
    ),
    "account": (
        ("account", "iban", "konto", "compte", "cuenta"),
        re.compile(r"\s{0,3}(?:no\.?|number|nr\.?)?\s{0,3}[:#=]?\s{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8}|[0-9]{6,18})\b"),
    ),
}


@functools.cache
def cues() -> ahocorasick.Automaton:
    """The automaton over all cues, each with the kinds it can belong to."""
    kinds: dict[str, list[str]] = {"@": ["email"], "+": ["phone"]} | {d: ["ip", "card"] for d in DIGITS}
    for kind, (words, _) in CUED.items():
        for word in {*words, *(w.capitalize() for w in words), *(w.upper() for w in words)}:
            kinds[word] = [kind]
    automaton = ahocorasick.Automaton()
    for cue, own in kinds.items():
        automaton.add_word(cue, own)
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of all personal data in a text, by kind and place."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # up to here, a kind has been searched
    for last, kinds in cues().iter(text):
        for kind in kinds:
            if last < done[kind]:
                continue
            if kind == "email":
                start = last
                while start > done[kind] and text[start - 1] in LOCAL_PART:
                    start -= 1
                if start < last and (domain := DOMAIN.match(text, last + 1)):
                    found[kind].append((start, domain.end()))
                    done[kind] = domain.end()
            elif kind in CUED:
                if data := CUED[kind][1].match(text, last + 1):
                    found[kind].append(data.span(1))
                    done[kind] = data.end()
            else:
                allowed, form, valid = NUMBERS[kind]
                start, end = last, last + 1
                while start > 0 and text[start - 1] in allowed:
                    start -= 1
                while end < len(text) and text[end] in allowed:
                    end += 1
                found[kind] += [m.span() for m in form.finditer(text, start, end) if valid(m[0])]
                done[kind] = end
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with the ``spans`` of personal data in their text.

    A span has a kind, a start and an end (exclusive), in characters; spans are
    ordered by kind as in ``KINDS``, then by place.  Spans of different kinds
    can overlap.  Null and empty texts have none.  Columns of ``docs`` stay,
    except one named ``spans``.
    """

    def compute(part):
        names = ("kind", "start", "end")
        return [[[dict(zip(names, s, strict=True)) for s in find_spans(t.as_py() or "")] for t in part.column(text)]]

    return add_columns(docs, text, SPANS, lambda: compute)


def masked(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets, such as ``[email]``."""
    out, at = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with all personal data in their text replaced by its kind; null texts and all columns stay."""

    def compute(part):
        return [[None if (t := value.as_py()) is None else masked(t) for value in part.column(text)]]

    return add_columns(docs, text, f"`{text}` string", lambda: compute).select(docs.columns)


def number_of(kind: str) -> F.Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def joined(spans: F.Column | str) -> F.Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of mail addresses, network addresses, card and phone numbers, and all spans."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(number_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
