"""Find the documents that match each of a set of short texts best.

The search is reversed: not the documents are indexed but the items, which are
few and small. Every task gets the inverted index of their terms, streams its
documents' term counts through it, and keeps a heap of the best documents for
each item. The heaps of all tasks are merged in the end. Documents are read once
and never shuffled; what moves is at most ``top`` rows for each item and task.

The score is BM25 in whole numbers (see :func:`term_weight` and
:func:`length_norm`), so that every run gives the same ranks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroflux.llm.terms import term_splitter, text_bytes
from aeroflux.llm.text import text_chunks
from aeroflux.session import store

# An index covers items with so many bytes of text; more items are searched for in several passes.
INDEX_BYTES = 4 << 20
# Pairs of a document and an item that are scored at once.
SCORED_AT_ONCE = 1 << 16


class ItemIndex:
    """Inverted index over the terms of some items: the items that hold each term, and how often."""

    def __init__(self, texts: list[str | None]):
        split = term_splitter()
        self.items = len(texts)
        self.terms: dict[bytes, int] = {}
        postings: list[list[tuple[int, int]]] = []
        for item, text in enumerate(texts):
            for term, times in Counter(split(text.encode() if text else None)).items():
                if term not in self.terms:
                    self.terms[term] = len(postings)
                    postings.append([])
                postings[self.terms[term]].append((item, times))
        self.bounds = np.cumsum([0, *map(len, postings)])
        flat = np.array([p for each in postings for p in each], np.int64).reshape(-1, 2)
        self.item, self.times = flat[:, 0], flat[:, 1]


def term_weight(n_documents: int, n_holding: int) -> int:
    """Weight of a term, in thousandths, that ``n_holding`` of the documents hold."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n_holding + 1)))


def length_norm(n_terms: int, n_documents: int, all_terms: int) -> int:
    """A document's length in percent of the mean, drawn a quarter of the way to 100."""
    return 100 - 75 + 75 * n_terms * n_documents // all_terms


def count_terms(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """``doc_id``, ``n_terms``, and number and count of each indexed term, for documents with any term."""
    shared = docs.sparkSession.sparkContext.broadcast(index.terms)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, number = term_splitter(), shared.value.get
        for chunk in text_chunks(batches):
            rows, sizes, bounds, terms, times = [], [], [0], [], []
            for row, text in enumerate(text_bytes(chunk.column("text"))):
                if found := split(text):
                    counts = Counter(map(number, found))
                    counts.pop(None, None)
                    rows.append(row)
                    sizes.append(len(found))
                    terms += counts.keys()
                    times += counts.values()
                    bounds.append(len(terms))
            offsets = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id").take(pa.array(rows, pa.int64())).cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))],
                names=["doc_id", "n_terms", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<long>")


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the bounds of each row in them."""
    bounds = column.offsets.to_numpy()
    return column.values.to_numpy()[bounds[0]:bounds[-1]], bounds - bounds[0]


def holding_documents(counted: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each indexed term. Every task adds up its own first."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(_lists(batch.column("terms"))[0], minlength=n_terms)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], names=["term", "held"])

    held = np.zeros(n_terms, np.int64)
    for row in counted.select("terms").mapInArrow(add, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).collect():
        held[row["term"]] = row["held"]
    return held


class Heaps:
    """The best documents found so far for each item, ``top`` at most."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.heaps: list[list[tuple[int, int, int]]] = [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)  # score that a document needs to get in

    def update(self, ids: list[int | None], scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        if len(ids) > self.top:  # what can't be among the best of these documents alone needs no look at
            kth = np.partition(scores, len(ids) - self.top, axis=0)[len(ids) - self.top]
            worth = scores >= np.maximum(self.least, kth)
        else:
            worth = scores >= self.least
        for row, item in zip(*(x.tolist() for x in np.nonzero(worth))):
            # Of equal scores the smaller id is better; null ids come last.
            entry = (int(scores[row, item]), *((0, 0) if ids[row] is None else (1, -ids[row])))
            heap = self.heaps[item]
            if len(heap) < self.top:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.top:
                self.least[item] = heap[0][0]

    def rows(self) -> pa.RecordBatch:
        found = [(item, -key if known else None, score) for item, heap in enumerate(self.heaps) for score, known, key in heap]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])


def _search(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """The best documents of each text, by its place in ``texts``: ``item``, ``doc_id``, ``score``."""
    index = ItemIndex(texts)
    counted = store(count_terms(docs, index), "term-counts")
    n_documents, all_terms = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    held = holding_documents(counted, len(index.terms))
    weights = np.array([term_weight(n_documents, int(n)) for n in held], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((index.items, index.bounds, index.item, index.times, weights))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, bounds, item, times, weights = shared.value
        heaps, step = Heaps(items, top), max(1, SCORED_AT_ONCE // max(1, items))
        for batch in (b.slice(k, step) for b in batches for k in range(0, b.num_rows, step)):
            terms, of_row = _lists(batch.column("terms"))
            counts, _ = _lists(batch.column("times"))
            norms = np.array([length_norm(n, n_documents, all_terms) for n in batch.column("n_terms").to_pylist()], np.int64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(of_row))
            value = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norms[row]))
            # Each term of a document goes to all items that hold it.
            n = bounds[terms + 1] - bounds[terms]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(bounds[terms], n)
            scores = np.zeros(batch.num_rows * items, np.int64)
            np.add.at(scores, np.repeat(row, n) * items + item[at], np.repeat(value, n) * times[at])
            heaps.update(batch.column("doc_id").to_pylist(), scores.reshape(-1, items))
        yield heaps.rows()

    found = counted.mapInArrow(rank, "item long, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def _blocks(items: DataFrame) -> Iterator[list]:
    """Items in runs of about INDEX_BYTES of text. Only one run is in memory at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        size += len(row["text"] or "")
        if size >= INDEX_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents for each item.

    ``docs`` has whole-number ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Only documents that share a term with the item are returned, fewer
    than ``top`` if there are no more. Ranks are unique: of equal scores the smaller
    ``doc_id`` comes first, null ids last. Null and empty texts have no terms.
    Repeated documents are ranked one by one; repeated items count once, and an
    ``item_id`` with several texts is searched for with each of them.
    """
    spark = docs.sparkSession
    id_field = T.StructField("item_id", items.schema["item_id"].dataType)
    found = []
    for block in _blocks(items.select("item_id", "text").distinct()):
        names = spark.createDataFrame([(k, row["item_id"]) for k, row in enumerate(block)],
                                      T.StructType([T.StructField("item", T.LongType()), id_field]))
        ranked = _search(docs, [row["text"] for row in block], top)
        found.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], T.StructType([id_field, *T._parse_datatype_string("rank int, doc_id long, score long")]))
    return reduce(DataFrame.union, found)
