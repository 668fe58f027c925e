"""Toxic passages, tagged by a linear-chain conditional random field.

Labels say which documents are toxic, not where. Words (or word beginnings) that
occur in toxic documents far more often than chance allows become the labelled
tokens; a two-state chain learns from them which words are toxic in which
company. Forward-backward marginals then give every word of a text a probability,
which add up to the amount of toxic words, and a logistic curve fitted to
the labels turns it into the score of the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.llm.text import RangeHash, text_chunks, utf8_bytes, word_spans

# Labelled documents that the tagger learns from, chosen by a hash of their ids.
# About a tenth as many bytes as an executor holds; more of them change little.
SAMPLE_DOCUMENTS = 5000
ROUNDS = 40
THRESHOLD = 0.7
PREFIX_BYTES = (4, 5)
_WEIGHTS = 1 << 21
_BLOCK = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"')("))


@dataclass
class Tokens:
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    features: np.ndarray  # one row of feature numbers per word


def tokens(data: np.ndarray, bounds: np.ndarray) -> Tokens:
    """Words without punctuation at their end, as hashed features: the word and its beginnings."""
    starts, ends, rows = word_spans(data, bounds)
    for _ in range(3):
        ends = ends - ((ends - starts > 1) & _PUNCTUATION[data[ends - 1]])
    hashes = RangeHash(_LOWER[data])
    kinds = [hashes(starts, ends), *(hashes(starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in PREFIX_BYTES)]
    return Tokens(starts, ends, rows, np.stack([(k % np.uint64(_WEIGHTS)).astype(np.int32) for k in kinds], axis=1))


def _through(steps: tuple[np.ndarray, ...], inverse: bool) -> tuple[np.ndarray, np.ndarray]:
    """Carry a pair of state weights through all 2 x 2 steps of a chain.

    Blocks are multiplied out side by side, then joined, then carried through, so
    the loop is as long as a block and not as the text.
    """
    n = len(steps[0])
    lanes = -(-n // _BLOCK)
    padded = [np.concatenate((s, np.full(lanes * _BLOCK - n, fill))).reshape(lanes, _BLOCK).T
              for s, fill in zip(steps, (1.0, 0.0, 0.0, 1.0))]
    order = range(_BLOCK - 1, -1, -1) if inverse else range(_BLOCK)
    a, b, c, d = np.ones(lanes), np.zeros(lanes), np.zeros(lanes), np.ones(lanes)
    for k in order:
        p, q, r, s = (x[k] for x in padded)
        if inverse:
            a, b, c, d = p * a + q * c, p * b + q * d, r * a + s * c, r * b + s * d
        else:
            a, b, c, d = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        top = np.maximum(np.maximum(a, b), np.maximum(c, d))
        a, b, c, d = a / top, b / top, c / top, d / top
    x, y = np.empty(lanes), np.empty(lanes)
    u = v = 0.5
    blocks = list(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist()))
    for lane in range(lanes - 1, -1, -1) if inverse else range(lanes):
        x[lane], y[lane] = u, v
        p, q, r, s = blocks[lane]
        u, v = (p * u + q * v, r * u + s * v) if inverse else (u * p + v * r, u * q + v * s)
        u, v = u / (u + v), v / (u + v)
    first, second = np.empty((_BLOCK, lanes)), np.empty((_BLOCK, lanes))
    for k in order:
        p, q, r, s = (z[k] for z in padded)
        if inverse:
            first[k], second[k] = x, y
            x, y = p * x + q * y, r * x + s * y
        else:
            x, y = x * p + y * r, x * q + y * s
        total = x + y
        x, y = x / total, y / total
        if not inverse:
            first[k], second[k] = x, y
    return first.T.ravel()[:n], second.T.ravel()[:n]


def marginals(odds: np.ndarray, begins: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state for every word, and expected moves between states.

    ``odds`` holds each word's log odds of being toxic by itself, ``begins`` marks
    the first word of each text, and ``change`` has the log weights of moves.
    """
    toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    clean, move = 1 - toxic, np.exp(change)
    steps = tuple(np.where(begins, 1.0, move[i, j]) * (toxic if j else clean) for i in (0, 1) for j in (0, 1))
    a0, a1 = _through(steps, inverse=False)
    b0, b1 = _through(steps, inverse=True)
    found = a1 * b1 / (a0 * b0 + a1 * b1)
    inner = np.flatnonzero(~begins)
    pairs = np.stack([(a0, a1)[i][inner - 1] * steps[2 * i + j][inner] * (b0, b1)[j][inner] for i in (0, 1) for j in (0, 1)])
    return found, (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


def _amount(toxic: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Log of the expected toxic words of each text. Squares keep the small doubts of a long text from adding up."""
    return np.log(np.bincount(rows, weights=toxic ** 2, minlength=n) + 1e-2)


@dataclass
class Tagger:
    weights: np.ndarray
    bias: float
    change: np.ndarray
    curve: tuple[float, float]  # slope and offset over the log of the expected toxic words

    def words(self, found: Tokens) -> np.ndarray:
        if not len(found.rows):
            return np.zeros(0)
        begins = np.append(True, np.diff(found.rows) != 0)
        return marginals(self.weights[found.features].sum(axis=1) + self.bias, begins, self.change)[0]

    def scores(self, toxic: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] * _amount(toxic, rows, n) + self.curve[1])))


def _telling_features(features: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Features that toxic documents have more often than the number of features tried explains.

    A feature counts once after each different word, so copies of a text don't
    make its words look telling.
    """
    before = np.append(0, features[:-1, 0]).astype(np.int64)
    place = (labels[rows] * _WEIGHTS + before)[:, None] * _WEIGHTS + features
    place = np.unique(place)
    features = place % _WEIGHTS
    toxic = np.bincount(features[place >= _WEIGHTS ** 2], minlength=_WEIGHTS)
    clean = np.bincount(features, minlength=_WEIGHTS) - toxic
    share = np.clip(toxic.sum() / max(len(features), 1), 1e-6, 1 - 1e-6)
    total = np.maximum(toxic + clean, 1)
    rate = np.clip(toxic / total, 1e-9, 1 - 1e-9)
    surprise = toxic * np.log(rate / share) + clean * np.log((1 - rate) / (1 - share))
    return (rate > 0.97) & (surprise > np.log(max(1, np.count_nonzero(toxic + clean))))


def fit_tagger(texts: list[str | None], labels: np.ndarray) -> Tagger:
    """Learn from whole texts and their 0/1 labels. Without both labels every score is the share of ones."""
    share = float(np.clip(np.mean(labels) if len(labels) else 0.0, 1e-6, 1 - 1e-6))
    tagger = Tagger(np.zeros(_WEIGHTS), -5.0, np.zeros((2, 2)), (0.0, float(np.log(share / (1 - share)))))
    if len(set(labels.tolist())) < 2:
        return tagger
    # A chunk at a time, as the hashes take many times the memory of the text.
    chunks = list(text_chunks([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])], limit=1 << 20))
    sizes = [chunk.num_rows for chunk in chunks]
    found = [tokens(*utf8_bytes(chunk.column("text"))) for chunk in chunks]
    features = np.concatenate([part.features for part in found])
    rows = np.concatenate([part.rows + first for part, first in zip(found, np.cumsum([0, *sizes]))])
    if not len(rows):
        return tagger
    telling = _telling_features(features, rows, labels)
    target = telling[features].any(axis=1) & (labels[rows] == 1)

    # All toxic documents and as many clean ones show the chain enough of both.
    n_toxic = int(labels.sum())
    learn = (labels == 1) | (np.cumsum(labels == 0) <= n_toxic)
    used = learn[rows]
    features, y, rows = features[used], target[used].astype(float), rows[used]
    begins = np.append(True, np.diff(rows) != 0)
    inner = np.flatnonzero(~begins)
    moves = np.bincount((2 * y[inner - 1] + y[inner]).astype(int), minlength=4).reshape(2, 2)
    seen = np.full(_WEIGHTS, 1e-3)
    seen_bias, seen_change = 1e-3, np.full((2, 2), 1e-3)
    for _ in range(ROUNDS):
        p, expected = marginals(tagger.weights[features].sum(axis=1) + tagger.bias, begins, tagger.change)
        slope = np.bincount(features.ravel(), weights=np.repeat(y - p, features.shape[1]), minlength=_WEIGHTS) - 0.1 * tagger.weights
        seen += slope ** 2
        tagger.weights += slope / np.sqrt(seen)
        seen_bias += (y - p).sum() ** 2
        tagger.bias += 0.5 * (y - p).sum() / np.sqrt(seen_bias)
        gap = moves - expected - 0.1 * tagger.change
        seen_change += gap ** 2
        tagger.change += 0.3 * gap / np.sqrt(seen_change)

    x = np.concatenate([_amount(tagger.words(part), part.rows, n) for part, n in zip(found, sizes)])
    curve = np.array([1.0, 0.0])
    inputs = np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(30):  # Newton's method for the logistic curve, lightly held back
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (labels - p) - 0.01 * curve
        curve = curve + np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(2), slope)
    tagger.curve = (float(curve[0]), float(curve[1]))
    tagger.weights = tagger.weights.astype(np.float32)
    return tagger


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Tagger:
    """Fit a tagger to at most ``sample`` of the labelled documents.

    Rows without a label are left out; a document with several labels is toxic if one says so.
    """
    known = labels.where("toxic IS NOT NULL").select(F.col("doc_id").alias("id"), "toxic").groupBy("id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("id")).select("id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["id"], r["text"] or ""))
    return fit_tagger([r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64))


def score_texts(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` and ``toxic_spans`` of every whole text.

    Spans are character offsets of runs of words that are more likely toxic than
    not. Null and empty texts have none, and the score of a text without toxic words.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            data, bounds = utf8_bytes(chunk.column("text"))
            found = tokens(data, bounds)
            toxic = tagger.words(found)
            scores = tagger.scores(toxic, found.rows, chunk.num_rows)
            hit = toxic >= 0.5
            same = np.append(False, (np.diff(found.rows) == 0) & hit[:-1]) if len(hit) else hit
            first = np.flatnonzero(hit & ~same)
            last = np.flatnonzero(hit & ~np.append(same[1:] & hit[1:], False)) if len(hit) else first
            letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            begin = letters[bounds[found.rows[first]]]
            spans = pa.StructArray.from_arrays(
                [pa.array(letters[found.starts[first]] - begin), pa.array(letters[found.ends[last]] - begin)], names=["start", "end"])
            offsets = np.searchsorted(found.rows[first], np.arange(chunk.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(offsets), spans)], names=["doc_id", "score", "predicted", "toxic_spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, score double, predicted int, toxic_spans array<struct<start: bigint, end: bigint>>")
