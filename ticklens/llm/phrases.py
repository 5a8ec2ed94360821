"""Find phrases whose words belong together, by prefix-free parsing.

Texts are parsed into chunks that start wherever a run of three words has a
certain hash, so copied passages give the same chunks wherever they stand.  A
chunk reaches three words into the next one; a phrase of up to four words lies
whole in the chunk that it starts in, and is counted there alone.  Phrases are
counted once in each distinct chunk, times the number of places the chunk has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklens.llm.batches import read, slices, staged
from ticklens.llm.bits import bit_array, is_set
from ticklens.llm.hashing import mixed, run_hashes, word_hashes

LONGEST = 4
#: Words that neighbouring chunks share, and that decide where a chunk starts.
TRIGGER = LONGEST - 1
#: One run of words in so many starts a chunk; a chunk without a start inside ends after MOST_WORDS.
SPACING = 48
MOST_WORDS = 4096
LEAST_TIMES = 30
TOP = 2000
#: A phrase is dropped if a longer one holds it in this share of its places, in percent.
CONTAINED = 80
SCALE = 2_000_000
UNKNOWN = "und"

#: Marks and line ends part texts into pieces that no phrase crosses; tabs part words like spaces.
BREAK = b"."
PARTED = bytes.maketrans(b",;:!?\n\v\f\r\t", BREAK * 9 + b" ")

#: Bits for each frequent phrase in the filter of the next longer ones, and the most bits a filter may have.
FILTER_BITS = 16
MOST_BITS = 1 << 30


def tokens(text: bytes) -> list[bytes]:
    """Words of a text, A-Z lower-cased, with a single ``.`` wherever a piece ends, and some after the last."""
    found = text.lower().translate(PARTED).replace(BREAK, b" . ").split(b" ")
    kept, last = [], BREAK
    for token in found:
        if token and not (token == last == BREAK):
            kept.append(token)
            last = token
    return kept + [BREAK] * TRIGGER if kept else kept


def chunks(text: bytes) -> Iterator[tuple[bytes, int]]:
    """The overlapping chunks of a text, each with its number of words before the next one starts."""
    found = tokens(text)
    end = len(found) - TRIGGER
    starts = np.flatnonzero(run_hashes(word_hashes(found), TRIGGER)[1:end] % np.uint64(SPACING) == 0) + 1
    for start, stop in zip([0, *starts.tolist()], [*starts.tolist(), end], strict=True):
        for at in range(start, stop, MOST_WORDS):
            last = min(at + MOST_WORDS, stop)
            yield b" ".join(found[at : last + TRIGGER]), last - at - found[at:last].count(BREAK)


def parsed(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The dictionary of a corpus: each distinct ``chunk`` of a language, its own ``words``, and how many ``times`` it occurs."""
    chosen = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))

    def run(batches):
        for batch in batches:
            for part in slices(batch.filter(batch.column("text").is_valid()), "text"):
                rows = [list(chunks(value.as_py())) for value in part.column("text").cast(pa.binary())]
                owners = np.repeat(np.arange(len(rows)), [len(own) for own in rows])
                found = pa.array([c for own in rows for c, _ in own], pa.binary()).cast(pa.string())
                columns = [part.column("lang").take(pa.array(owners)), found, pa.array([n for own in rows for _, n in own], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "chunk", "words"])

    found = chosen.mapInArrow(run, "lang string, chunk string, words long")
    return found.groupBy("lang", "chunk", "words").agg(F.count("*").alias("times"))


def keys(hashes: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """One hash for a phrase in a language."""
    return mixed(hashes ^ languages)


def counted(dictionary: DataFrame, length: int, frequent: np.ndarray | None) -> DataFrame:
    """How often (``a``) phrases of ``length`` words occur in each language.

    ``frequent`` marks the phrases of one word less that occur often enough.
    Phrases whose first or last words are not among them are left out: they
    can't occur more often themselves.  A filter that is too full lets more
    phrases through, which changes no count.
    """
    sent = dictionary.sparkSession.sparkContext.broadcast(frequent)
    stop = xxh(BREAK)

    def run(batches):
        known = sent.value
        for batch in batches:
            for part in slices(batch, "chunk"):
                texts = [c.as_py().split(b" ") for c in part.column("chunk").cast(pa.binary())]
                sizes = np.array([len(t) for t in texts])
                words = [w for t in texts for w in t]
                hashes = word_hashes(words)
                coded = part.column("lang").dictionary_encode()
                own = word_hashes([v.encode() for v in coded.dictionary.to_pylist()])
                language = np.repeat(own[coded.indices.to_numpy()], sizes)
                times = np.repeat(part.column("times").to_numpy(), sizes)
                # A phrase starts before the words that belong to the next chunk, and has no break in it.
                fits = np.arange(len(words)) < np.repeat(np.cumsum(sizes) - TRIGGER, sizes)
                breaks = np.concatenate([[0], np.cumsum(hashes == stop)])
                at = np.flatnonzero(fits[: len(words) - length + 1])
                at = at[breaks[at + length] == breaks[at]]
                if known is not None:
                    shorter = keys(run_hashes(hashes, length - 1), language[: len(words) - length + 2])
                    good = is_set(known, shorter % np.uint64(8 * len(known)))
                    at = at[good[at] & good[at + 1]]
                _, first, kind = np.unique(keys(run_hashes(hashes, length)[at], language[at]), return_index=True, return_inverse=True)
                sums = np.zeros(len(first), np.int64)
                np.add.at(sums, kind, times[at])
                starts = at[first]
                rows = np.searchsorted(np.cumsum(sizes), starts, "right")
                phrases = pa.array([b" ".join(words[i : i + length]) for i in starts.tolist()], pa.binary()).cast(pa.string())
                columns = [part.column("lang").take(pa.array(rows)), phrases, pa.array(sums)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "a"])

    found = dictionary.mapInArrow(run, "lang string, phrase string, a long")
    return found.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def xxh(word: bytes) -> np.uint64:
    return word_hashes([word])[0]


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase of a language, at a place given by its hash."""
    bits = min(MOST_BITS, max(1 << 16, 1 << (FILTER_BITS * phrases.count()).bit_length()))

    def run(batches):
        for batch in batches:
            found = []
            for lang, phrase in zip(batch.column("lang"), batch.column("phrase").cast(pa.binary()), strict=True):
                words = phrase.as_py().split(b" ")
                found.append(keys(run_hashes(word_hashes(words), len(words)), xxh(lang.as_py().encode()))[0] % np.uint64(bits))
            yield pa.RecordBatch.from_arrays([pa.array(np.array(found, np.int64))], names=["position"])

    return bit_array(phrases.mapInArrow(run, "position long"), bits)


def frequent_phrases(dictionary: DataFrame, least: int = LEAST_TIMES) -> DataFrame:
    """All phrases of one to four words that occur ``least`` times or more in a language, with their ``length``."""
    found, known = None, None
    for length in range(1, LONGEST + 1):
        often = staged(counted(dictionary, length, known).where(F.col("a") >= least), "phrases")
        if length < LONGEST:
            known = phrase_filter(often)
        often = often.withColumn("length", F.lit(length))
        found = often if found is None else found.union(often)
    return found


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Phrases of two words and more with their lowest ``score`` over all cuts in two, and the parts' counts there.

    A cut's score is twice the phrase's count over the sum of its parts'
    counts, in millionths and rounded down; of equal scores the earliest cut counts.
    """
    longer = phrases.where("length > 1").drop("length")
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("n"))
    cut = longer.select("lang", "phrase", "a", F.expr("explode(sequence(1, size(split(phrase, ' ')) - 1)) AS k"))
    cut = cut.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn("tail", F.expr("substr(phrase, length(head) + 2)"))
    cut = cut.join(parts.toDF("lang", "head", "l"), ["lang", "head"]).join(parts.toDF("lang", "tail", "r"), ["lang", "tail"])
    # Decimals, since the product may pass 64 bits.
    score = F.expr(f"cast((cast(a AS decimal(20, 0)) * {SCALE}) div (cast(l AS decimal(20, 0)) + r) AS long)")
    best = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def contained(phrases: DataFrame, share: int = CONTAINED) -> DataFrame:
    """Phrases (``lang``, ``phrase``) that mostly occur inside one longer phrase."""
    inner = F.expr(
        "flatten(transform(sequence(2, length - 1), n -> transform(sequence(1, length - n + 1),"
        " i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"
    )
    inside = phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("outer"))
    most = inside.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    held = F.expr(f"cast(outer AS decimal(20, 0)) * 100 >= cast(a AS decimal(20, 0)) * {share}")
    return phrases.join(most, ["lang", "phrase"]).where(held).select("lang", "phrase")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_TIMES, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most and apart least.

    A row has the phrase's ``rank`` in its language, its count ``a``, the counts
    ``l`` and ``r`` of its two parts at its weakest cut, the number ``n`` of all
    words of the language, and its ``score`` (see ``weakest_cuts``).  Equal
    scores are ordered by ``a`` and then by the phrase's bytes.  Phrases that
    mostly occur inside a longer one are left out.  A null language is ``und``,
    a null text is empty, and repeated rows count each time.
    """
    dictionary = staged(parsed(docs, text, lang), "chunks")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("words") * F.col("times")).alias("n"))
    phrases = frequent_phrases(dictionary, least)
    scored = weakest_cuts(phrases).join(contained(phrases), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First among parts of a language, so that no task gets all phrases of a large one.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    near = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read(spark, folder, "documents"))
