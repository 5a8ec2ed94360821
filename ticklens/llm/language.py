"""Identify the language of texts with a small convolutional network over bytes.

Filters two, three and four bytes wide slide over windows of 256 bytes; the
strongest answer of each filter in a window decides between the languages.  The
network is trained with numpy on a bounded sample of labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.batches import add_columns, read

WIDTHS = (2, 3, 4)
FILTERS = 16
DEPTH = 8
WINDOW = 256
WINDOWS_AT_ONCE = 256
SAMPLE_ROWS = 6000
EPOCHS = 8
BATCH = 64
#: Small samples are gone through more often, until the network has made so many steps.
LEAST_STEPS = 400
UNKNOWN = "und"


@dataclass
class Network:
    """Languages and weights: bytes to vectors, filters over them, and languages from the filters."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """For each place in each window, the vectors of the bytes that filters see there."""
        seen = np.lib.stride_tricks.sliding_window_view(windows, max(WIDTHS), axis=1)
        return self.vectors[seen].reshape(*seen.shape[:2], -1)

    def pooled(self, patches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each window, and all answers."""
        answers = (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(*patches.shape[:2], -1)
        return np.maximum(answers.max(axis=1) + self.bias, 0), answers

    def shares(self, pooled: np.ndarray) -> np.ndarray:
        """Probability of each language, per window."""
        scores = pooled @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def identify(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """The most probable language of each whole text, and its probability averaged over all windows."""
        cut = [windows_of(text) for text in texts]
        windows = np.concatenate(cut)
        parts = range(0, len(windows), WINDOWS_AT_ONCE)
        shares = [self.shares(self.pooled(self.patches(windows[i : i + WINDOWS_AT_ONCE]))[0]) for i in parts]
        starts = np.cumsum([0, *(len(c) for c in cut[:-1])])
        means = np.add.reduceat(np.concatenate(shares), starts) / np.array([len(c) for c in cut])[:, None]
        return [self.languages[i] for i in means.argmax(axis=1)], means.max(axis=1).clip(0, 1).tolist()


def windows_of(text: bytes) -> np.ndarray:
    """A text cut into windows of fixed length, the last one filled up with spaces; A-Z are lower-cased."""
    text = text.lower()
    return np.frombuffer(text.ljust(-(-max(len(text), 1) // WINDOW) * WINDOW), np.uint8).reshape(-1, WINDOW)


def fit(texts: list[bytes], labels: list[str], epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Train a network on the first window of each text, with Adam steps over small random batches."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows = np.concatenate([windows_of(t)[:1] for t in texts])
    truth = np.eye(len(languages), dtype=np.float32)[[languages.index(label) for label in labels]]
    # A narrow filter is a wide one that ignores the last bytes.
    sees = np.concatenate([np.repeat(np.arange(max(WIDTHS)) < w, DEPTH)[:, None].repeat(FILTERS, 1) for w in WIDTHS], 1)
    shapes = ((256, DEPTH), sees.shape, (sees.shape[1],), (sees.shape[1], len(languages)), (len(languages),))
    weights = [rng.normal(0, 0.3, s).astype(np.float32) if len(s) > 1 else np.zeros(s, np.float32) for s in shapes]
    weights[1] *= sees
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    batches = max(1, len(windows) // BATCH)
    for _ in range(max(epochs, -(-LEAST_STEPS // batches))):
        for rows in np.array_split(rng.permutation(len(windows)), batches):
            net = Network(languages, *weights)
            patches = net.patches(windows[rows])
            pooled, answers = net.pooled(patches)
            error = (net.shares(pooled) - truth[rows]) / len(rows)
            back = (error @ net.output.T) * (pooled > 0)
            best = answers.argmax(axis=1)
            at = np.arange(len(rows))[:, None]
            vectors = np.zeros_like(net.vectors)
            steps = (back[:, :, None] * net.filters.T).reshape(-1, DEPTH)
            seen = np.lib.stride_tricks.sliding_window_view(windows[rows], max(WIDTHS), axis=1)[at, best]
            np.add.at(vectors, seen.reshape(-1), steps)
            filters = np.einsum("nfp,nf->pf", patches[at, best], back) * sees
            step += 1
            for i, g in enumerate((vectors, filters, back.sum(0), pooled.T @ error, error.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.99 * second[i] + 0.01 * g * g
                rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                weights[i] = (weights[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-7)).astype(np.float32)
    return Network(languages, *weights)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> Network | None:
    """Fit a network to at most ``sample_rows`` labelled texts with letters; None if there are none.

    Rows are chosen by a hash of their text, copies counting once, and of each one
    window at a place given by that hash is used, so the driver holds a few
    megabytes at most.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    order = F.xxhash64(text)
    room = F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1
    cut = F.substring(F.col(text), (F.pmod(F.shiftright(order, 8), room) + 1).cast("int"), F.lit(WINDOW))
    # About twice the texts wanted pass this filter, so that no task returns more than its share.
    share = min(1.0, 2 * sample_rows / max(1, known.agg(F.approx_count_distinct(order)).first()[0]))
    likely = known.where(F.pmod(order, F.lit(1 << 20)) <= int(share * (1 << 20)))
    rows = likely.select(order.alias("order"), F.col(lang).alias("lang"), cut.alias("cut")).distinct()
    sample = rows.orderBy("order", "lang").limit(sample_rows).collect()
    return fit([r.cut.encode() for r in sample], [r.lang for r in sample]) if sample else None


def identify_languages(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """Documents with the predicted language of their whole text, ``lang_pred``, and its ``score`` from 0 to 1.

    Null texts, texts without letters, and all texts if there is no network, are
    ``und`` with a score of 0.  Only the text is looked at.  Columns of ``docs``
    stay, except any named like a result.
    """

    def compute(part):
        texts = [value.as_py() or "" for value in part.column(text)]
        chosen = [i for i, t in enumerate(texts) if network and any(map(str.isalpha, t))]
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if chosen:
            for i, language, score in zip(chosen, *network.identify([texts[i].encode() for i in chosen]), strict=True):
                languages[i], scores[i] = language, score
        return languages, scores

    return add_columns(docs, text, "lang_pred string, score double", lambda: compute)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that never saw a quarter of them.

    A document is held out of the training if the CRC-32 of its id, as text,
    leaves a remainder of 2 when divided by 4.
    """
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = train(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), network)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
