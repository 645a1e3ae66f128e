"""Toxicity scores from a small convolutional text classifier.

Words and their beginnings are hashed into a table of embeddings, whose sum stands for the word, so forms
of a word that training didn't see are known by their stem.  Filters of several widths slide over the word sequence,
each filter's strongest response in the text is kept (max pooling), and a logistic layer turns the
responses into a score.  Training runs in numpy on a bounded sample of labelled rows; scoring runs in the
executors over whole texts, however long, since the maximum over a text is the maximum over its pieces.

Scores depend on the text alone.  What counts as toxic may differ by language: a threshold is calibrated
for every language with enough labelled rows, and one over all rows serves the rest.

Defined results: null and empty texts, and texts without words, get the score of a text in which no
filter responds; a null language uses the common threshold; rows with a null label or no label aren't
learned from; repeated rows score alike; with only one label to learn from, every score is its share.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.words import blocks

WIDTHS = (1, 2, 3)
FILTERS = 6  # of each width
DIMENSIONS = 4
TABLE_BITS = 20
#: Lengths in bytes of the word beginnings that have embeddings of their own.
BEGINNINGS = (4, 5, 6, 7)
#: At most so many labelled rows are learned from, those with the smallest hash of their id.
MAX_TRAINING_ROWS = 4000
#: Longer texts are scored but not learned from, which bounds the sample's size.
MAX_TRAINING_BYTES = 50_000
#: A language gets its own threshold from so many calibration rows of either label on.
MIN_CALIBRATION_ROWS = 15
#: Bytes that two pieces of a long text share, so that no phrase is cut.
_OVERLAP = 256


@dataclass
class ToxicityModel:
    table: np.ndarray  # bucket -> embedding; zero for words that training didn't see
    filters: list[np.ndarray]  # per width: (width, dimensions, filters)
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    threshold: float = 0.5
    thresholds: dict[str, float] = field(default_factory=dict)  # by language

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Per text the strongest response of each filter, 0 at least."""
        out = np.zeros((len(texts), len(self.bias)), np.float32)
        for block in blocks(texts, _OVERLAP):
            hashes, piece = block.words(BEGINNINGS)
            if len(hashes):
                first = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
                best, _ = _responses(_vectors(self.table, _bucket(hashes)), first, self.filters, self.bias)
                np.maximum.at(out, block.rows[piece[first]], best)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.pooled(texts) @ self.weights + self.intercept).astype(np.float64)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _vectors(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Each word's embedding: the sum over its columns of ``ids``."""
    total = table[ids[:, 0]]
    for column in ids.T[1:]:
        total += table[column]
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _responses(vectors: np.ndarray, first: np.ndarray, filters: list[np.ndarray], bias: np.ndarray,
               where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Max-pooled filter responses per text, and on demand the word at which each is reached.

    ``vectors`` holds the words of all texts end to end, ``first`` the first word of each.  A phrase that
    would reach into the next text is cut there, as if followed by empty words.
    """
    best, places, done = [], [], 0
    ends = np.r_[first[1:], len(vectors)]
    for kernel in filters:
        width, _, n = kernel.shape
        response = vectors @ kernel[0]
        for step in range(1, width):
            part = vectors[step:] @ kernel[step]
            for back in range(1, step + 1):  # these words' followers are in the next text
                at = ends - back
                at = at[(at >= first) & (at < len(part))]
                part[at] = 0
            response[:len(part)] += part
        response += bias[done:done + n]
        done += n
        best.append(np.maximum(np.maximum.reduceat(response, first, axis=0), 0))
        if where:
            text = np.repeat(np.arange(len(first)), ends - first)
            place = np.full((len(first), n), -1)
            for k in range(n):
                hit = np.flatnonzero((response[:, k] == best[-1][text, k]) & (response[:, k] > 0))
                place[text[hit[::-1]], k] = hit[::-1]
            places.append(place)
    return np.concatenate(best, axis=1), np.concatenate(places, axis=1) if where else None


def train(texts: pa.Array, labels: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.003,
          seed: int = 0) -> ToxicityModel:
    """Fit the classifier by ``steps`` steps of gradient descent (Adam).

    The first embedding dimension starts at how much more often a word is in texts of label 1 than
    expected, the rest at random, so filters respond to telling words from the start.
    """
    random = np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    n = FILTERS * len(WIDTHS)
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in filters:
        kernel[:, 0] = np.abs(kernel[:, 0]) + 1 / len(kernel)
    model = ToxicityModel(np.zeros((1 << TABLE_BITS, DIMENSIONS), np.float32), filters,
                          np.full(n, -0.5, np.float32), np.full(n, 2 / n, np.float32),
                          float(np.log(share / (1 - share))))
    found = [(_bucket(h).astype(np.int32), b.rows[p]) for b in blocks(texts) for h, p in [b.words(BEGINNINGS)]]
    if not found or not 0 < labels.sum() < len(labels):
        model.weights[:] = 0
        return model
    words, rows = map(np.concatenate, zip(*found))
    del found
    start = np.searchsorted(rows, np.arange(len(labels) + 1))
    seen, toxic = np.zeros((2, 1 << TABLE_BITS), np.float32)
    for label, a, b in zip(labels, start, start[1:]):
        own = np.unique(words[a:b])
        seen[own] += 1
        toxic[own] += label
    excess = (toxic - seen * share) / np.sqrt(seen * share + 1)
    table = model.table
    known = np.flatnonzero(seen)
    table[known] = random.normal(0, 0.05, (len(known), DIMENSIONS))
    table[:, 0] = np.sign(excess) * np.log1p(np.abs(excess))
    table[0] = 0  # stands for a beginning that a short word doesn't have

    parameters = [table, *filters, model.bias, model.weights, np.array([model.intercept], np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    some = np.flatnonzero(np.diff(start))
    while step < steps:
        for chosen in np.array_split(random.permutation(some), max(1, len(some) // batch)):
            step += 1
            ids = np.concatenate([words[start[i]:start[i + 1]] for i in chosen])
            first = np.r_[0, np.cumsum(start[chosen + 1] - start[chosen])[:-1]]
            ends = np.r_[first[1:], len(ids)]
            pooled, place = _responses(_vectors(table, ids), first, filters, model.bias, where=True)
            error = (_sigmoid(pooled @ model.weights + parameters[-1][0]) - labels[chosen]) / len(chosen)
            slopes = [np.zeros_like(p) for p in parameters[1:]]
            slopes[-1][0] = error.sum()
            slopes[-2][:] = pooled.T @ error + 1e-4 * model.weights
            back = error[:, None] * model.weights * (place >= 0)
            slopes[-3][:] = back.sum(axis=0)
            touched, moved = [], []
            for k, kernel in enumerate(filters):
                here = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(len(kernel)):
                    at = place[:, here] + j
                    inside = (place[:, here] >= 0) & (at < ends[:, None])
                    at, flow = np.where(inside, at, 0), back[:, here] * inside
                    vectors = _vectors(table, ids[at.ravel()]).reshape(*at.shape, -1)
                    slopes[k][j] = np.einsum("tfd,tf->df", vectors, flow)
                    touched.append(ids[at[inside]].ravel())
                    moved.append(np.repeat((flow[:, :, None] * kernel[j].T)[inside], ids.shape[1], axis=0))
            at, where = np.unique(np.concatenate(touched), return_inverse=True)
            slope = np.zeros((len(at), DIMENSIONS), np.float32)
            np.add.at(slope, where, np.concatenate(moved))
            slope[at == 0] = 0
            for p, (m, v), s, i in zip(parameters, moments, [slope, *slopes], [at, *[...] * len(slopes)]):
                m[i] = 0.9 * m[i] + 0.1 * s
                v[i] = 0.999 * v[i] + 0.001 * s * s
                p[i] -= rate * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    model.intercept = float(parameters[-1][0])
    return model


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the best F1, halfway to the next lower score."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(1, labels.sum()))
    ordered = scores[order]
    f1[:-1][ordered[:-1] == ordered[1:]] = -1  # equal scores can't be told apart
    at = int(np.argmax(f1))
    return float((ordered[at] + (ordered[at + 1] if at + 1 < len(ordered) else 0)) / 2)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Train on the documents (``doc_id``, ``text``, ``lang``) of at most ``max_rows`` labels (``doc_id``, ``toxic``).

    Thresholds are calibrated on a fifth of the sample by a model that learned from the rest; the model
    returned learned from all of it.
    """
    drawn = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    short = F.coalesce(F.octet_length("text"), F.lit(0)) <= MAX_TRAINING_BYTES
    sample = (docs.where(short).select("doc_id", F.col("text").cast("binary").alias("text"), "lang")
              .join(F.broadcast(drawn), "doc_id").toArrow().sort_by("doc_id"))  # as many rows as drawn
    texts, labels = sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(np.float32)
    calibrate = np.random.default_rng(0).permutation(len(labels)) % 5 == 4
    model = train(texts, labels)
    if not 0 < labels[calibrate].sum() < calibrate.sum():
        return model
    scores = train(texts.filter(pa.array(~calibrate)), labels[~calibrate]).score(texts.filter(pa.array(calibrate)))
    labels, langs = labels[calibrate], np.array(sample["lang"].to_pylist(), object)[calibrate]
    model.threshold = best_threshold(scores, labels)
    for lang in {x for x in langs if x is not None}:
        own = langs == lang
        if min(labels[own].sum(), (1 - labels[own]).sum()) >= MIN_CALIBRATION_ROWS:
            model.thresholds[lang] = best_threshold(scores[own], labels[own])
    return model


def score_column(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    sent = spark.sparkContext.broadcast(model)  # its size is fixed by TABLE_BITS and DIMENSIONS

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.score(texts))

    return F.arrow_udf(apply, "double")(text.cast("binary")).alias("score")


def flag(docs: DataFrame, model: ToxicityModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add ``score``, the ``threshold`` of the document's language, and ``flagged``: the score reaches it."""
    threshold = F.lit(model.threshold)
    for lang, own in sorted(model.thresholds.items()):
        threshold = F.when(F.col(lang_col) == lang, own).otherwise(threshold)
    return (docs.withColumn("score", score_column(docs.sparkSession, model, F.col(text_col)))
            .withColumn("threshold", threshold).withColumn("flagged", F.col("score") >= F.col("threshold")))


def held_out(parts: int, part: int) -> Column:
    """Rows kept from learning, by the CRC-32 of their id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, decision: float = 0.3) -> DataFrame:
    """Score every document; a quarter of the labels is never learned from and serves to measure."""
    own = docs.select("doc_id", "text", "lang", held_out(4, 2).alias("held_out"))
    model = fit(own, labels.where(~held_out(4, 2)))
    return flag(own, model).select("doc_id", "held_out", "score", (F.col("score") >= decision).cast("int")
                                           .alias("predicted"), "threshold", "flagged")


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every whole text of ``documents`` as ``labels.toxic`` marks it."""
    return toxicity_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/labels.parquet"))
