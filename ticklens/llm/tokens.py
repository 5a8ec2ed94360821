"""Token ids and token counts of whole texts, with the vocabulary file's own library."""

from __future__ import annotations

import functools
import json
import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.batches import add_columns, read, return_memory

PIECE_CHARS = 1 << 20
LOOK_UP_CHARS = 4 << 20
KNOWN_BYTES = 128 << 20
#: Unknown words that are encoded as one text.
AT_ONCE = 100
TOKEN_LIMIT = 2048

#: Letters that Unicode normalisation and lower-casing turn into letters alone.  Others can leave an accent behind,
#: such as the capital dotted I, and an accent forms a token with a mark after it.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿぁ-ゖァ-ヺ一-鿿가-힣"
#: Between such a letter and a mark, where vocabularies of the ``tokenizers`` library start a new token.
MARK = re.compile(rf"(?<=[{LETTERS}])(?=[!-/:-@\\-`{{-~、。，！？：；])")
PLAIN = re.compile(f"[{LETTERS}]+")
#: As MARK, but not within special tokens such as <|endoftext|>.
STOP = re.compile(rf"(?<=[{LETTERS}])(?=[.,;:!?、。，！？：；])")
#: A mark that ends a word.  Cut off, it leaves a word that was often seen before.
LAST_MARK = f"([{LETTERS}])([.,;:!?、。，！？：；]) "
#: Before a single space between a visible character and a letter, where no vocabulary has a token across.
SPACE = re.compile(r"(?<=\S) (?=[^\W\d_])")

LOWER = {"type": "Lowercase"}
#: Compose accents, turn white space into single spaces, and lower-case.
NORMALISE = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, LOWER],
}
#: Keep words, digits and marks, but no white space.
FIND = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
#: Then write every byte as a visible character.
SPELL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
FIND_AND_SPELL = {"type": "Sequence", "pretokenizers": [FIND, SPELL]}
#: Text that SPELL leaves as it is, once white space is gone.
ASCII = re.compile("[\t\n\r -~]*")


def tokenizer(content: str):
    """The ``tokenizers`` library with a vocabulary file's settings, without padding or truncation."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(content)
    made.no_padding()
    made.no_truncation()
    return made


@functools.lru_cache(maxsize=2)
def encoder(kind: str, content: bytes) -> Callable[[list[str]], list[list[int]]]:
    """Batch encoding with the library that a vocabulary file belongs to, without begin, end or padding."""
    if kind == ".model":
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=content).encode
    library = tokenizer(content.decode())
    return lambda texts: [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]


@functools.lru_cache(maxsize=2)
def counter(kind: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """Batch encoding as by ``encoder``, for the numbers of tokens alone.

    Normalising and spelling take the library much of its time, but leave most
    texts as they are.  Where a vocabulary has these steps, texts are encoded
    without those that would change nothing.
    """
    if kind == ".model":
        encode = encoder(kind, content)
        return lambda texts: list(map(len, encode(texts)))
    settings = json.loads(content)
    steps = settings.get("normalizer"), settings.get("pre_tokenizer")
    # Some added tokens are looked for in normalised text, so they need every step.
    late = any(token["normalized"] for token in settings.get("added_tokens", []))
    whole = composed = plain = tokenizer(content.decode())
    if steps == (NORMALISE, FIND_AND_SPELL) and not late:
        composed = tokenizer(json.dumps(settings | {"normalizer": LOWER}))
        plain = tokenizer(json.dumps(settings | {"normalizer": LOWER, "pre_tokenizer": FIND}))

    def count(texts: list[str]) -> list[int]:
        forms = [2 if ASCII.fullmatch(text) else int(is_normalized("NFC", text)) for text in texts]
        counts = [0] * len(texts)
        for form, library in enumerate((whole, composed, plain)):
            places = [i for i, own in enumerate(forms) if own == form]
            found = library.encode_batch_fast([texts[i] for i in places], add_special_tokens=False)
            for i, tokens in zip(places, found, strict=True):
                counts[i] = len(tokens)
        return counts

    return count


def pieces(text: str, kind: str = ".json", most: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where no token of a vocabulary of this kind crosses; ``sentencepiece`` adds the spaces itself."""
    start, safe = 0, SPACE if kind == ".model" else re.compile(f"{SPACE.pattern}|{STOP.pattern}")
    while len(text) - start > most and (cut := safe.search(text, start + most)):
        yield text[start : cut.start()]
        start = cut.end() if kind == ".model" else cut.start()
    yield text[start:]


def as_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return np.array(ids, "<u4").tobytes()


class Words(dict):
    """Tokens, as bytes, of words seen before, for a vocabulary that drops white space and marks the ends of words."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self.encode, self.bytes = encoder(".json", content), 0
        vocabulary = Tokenizer.from_str(content.decode()).get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def learn(self, words: list[str], values: list[bytes]) -> None:
        self.update(zip(words, values, strict=True))
        self.bytes += sum(map(sys.getsizeof, words)) + sum(map(sys.getsizeof, values)) + 100 * len(words)

    def learn_plain(self, words: list[str]) -> None:
        """Words of LETTERS alone end exactly once, so many can be encoded as one text."""
        texts = [" ".join(words[i : i + AT_ONCE]) for i in range(0, len(words), AT_ONCE)]
        ids = np.array([i for own in self.encode(texts) for i in own], "<u4")
        stops, data = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist(), ids.tobytes()
        self.learn(words, [data[i:j] for i, j in zip([0, *stops], stops)])

    def learn_new(self, new: list[str]) -> None:
        """Words without an entry, cut before their marks where they have any."""
        plain = set(filter(PLAIN.fullmatch, new))
        # Brackets can belong to special tokens, which stay whole.
        parts = {w: [w] if "<" in w or "[" in w else MARK.split(w) for w in new if w not in plain}
        unseen = {p for own in parts.values() for p in own if p not in self} - plain
        letters = set(filter(PLAIN.fullmatch, unseen))
        self.learn_plain([*plain, *letters])
        others = list(unseen - letters)
        self.learn(others, list(map(as_bytes, self.encode(others))))
        cut = [word for word, own in parts.items() if len(own) > 1]
        self.learn(cut, [b"".join(map(self.__getitem__, parts[word])) for word in cut])

    def look_up(self, texts: list[str]) -> list[bytes]:
        """The tokens of texts, a few million characters together; each distinct word is looked up once."""
        if self.bytes > KNOWN_BYTES:
            self.clear()
            self.bytes = 0
        spaced = pc.replace_substring(pa.array(texts, pa.string()), "\n", " ")
        words = pc.split_pattern(pc.replace_substring_regex(spaced, LAST_MARK, r"\1 \2 "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := list(filterfalse(self.__contains__, distinct)):
            self.learn_new(new)
        found = pa.array(list(map(self.__getitem__, distinct)), pa.binary()).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, found), b"").to_pylist()

    def tokens(self, text: str) -> bytes:
        """The tokens of a whole text."""
        return self.tokens_of_all([text])[0]

    def tokens_of_all(self, texts: list[str]) -> list[bytes]:
        """The tokens of whole texts, long ones taken in pieces.

        Words are looked up for a few million characters at once: they repeat, so there are far fewer distinct ones,
        and encoding a few new ones takes nearly as long as encoding many.
        """
        found, batch, owners, size = [[] for _ in texts], [], [], 0

        def add_tokens() -> None:
            for owner, ids in zip(owners, self.look_up(batch), strict=True):
                found[owner].append(ids)
            return_memory()

        for i, text in enumerate(texts):
            for piece in pieces(text):
                batch.append(piece)
                owners.append(i)
                size += len(piece)
                if size >= LOOK_UP_CHARS:
                    add_tokens()
                    batch, owners, size = [], [], 0
        add_tokens()
        return list(map(b"".join, found))


@functools.lru_cache(maxsize=2)
def known_words(content: bytes) -> Words:
    """One memory of words for each Python worker, kept over its tasks."""
    return Words(content)


def vocabulary(spark: SparkSession, path: str):
    """A vocabulary file's kind and content, sent once to every executor; ``path`` is read where the job starts."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast((os.path.splitext(path)[1], file.read()))


def lengths(count: Callable, texts: Iterable[str], kind: str) -> list[int]:
    """The number of tokens of each text; texts are encoded in batches of about a million characters."""
    batch, owners, size, counts = [], [], 0, []
    for i, text in enumerate(texts):
        counts.append(0)
        for piece in pieces(text, kind):
            batch.append(piece)
            owners.append(i)
            size += len(piece)
            if size >= PIECE_CHARS:
                for owner, own in zip(owners, count(batch), strict=True):
                    counts[owner] += own
                batch, owners, size = [], [], 0
    for owner, own in zip(owners, count(batch), strict=True):
        counts[owner] += own
    return counts


def count_tokens(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Documents with the size of their text: ``n_bytes`` in UTF-8 and ``n_tokens``.

    ``path`` is a ``tokenizers`` JSON file or a ``sentencepiece`` model.  Texts
    are encoded in batches balanced by size, long ones in pieces cut where no
    token can cross, and only lengths leave the Python workers.  A null text
    counts as empty.  Columns of ``docs`` stay, except any named like a result.
    """
    sent = vocabulary(docs.sparkSession, path)

    def prepare():
        kind, content = sent.value
        count = counter(kind, content)

        def compute(part):
            texts = [t or "" for t in part.column(text).to_pylist()]
            return [len(t.encode()) for t in texts], lengths(count, texts, kind)

        return compute

    return add_columns(docs, text, "n_bytes long, n_tokens long", prepare)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 2,048 tokens.

    ``tokenizers`` is the folder of vocabulary files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
