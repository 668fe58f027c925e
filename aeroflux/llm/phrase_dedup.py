"""Remove passages of many words that already occurred in another document.

Recurring passages are confirmed first: stretches of windows that stand in
several documents (see :mod:`aeroflux.llm.repeats`). Where two documents agree
only in part, the recurring windows are compiled into Aho-Corasick automata, one
per shard of passages, and every text piece that may hold one is streamed through
the automaton of its shard, which finds every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.llm.repeats import divide_large_groups, open_stretches, range_arrays, stretches, with_ranges, word_tokens
from aeroflux.llm.text import RangeHash, covered, text_chunks, utf8_bytes, word_spans

WINDOW_WORDS = 50
PHRASE_WORDS = 12
# Pieces that share an automaton.
_SHARD_PIECES = 4096


def _pieces(window: int, phrase: int):
    """Cut the open stretches out of their texts, keyed by the phrase that they share."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            data, bounds = utf8_bytes(chunk.column("text"))
            starts, ends, word_rows = word_spans(data, bounds)
            limits = np.searchsorted(word_rows, np.arange(len(bounds)))
            rows, first, last = range_arrays(chunk)
            inside = limits[rows] + last + window <= limits[rows + 1]  # else from another row with this id
            rows, first, last = rows[inside], first[inside], last[inside]
            sizes = last - first + window
            own = np.concatenate(([0], np.cumsum(sizes)))
            words = np.repeat(limits[rows] + first - own[:-1], sizes) + np.arange(own[-1])
            found = stretches(RangeHash(RangeHash(data)(starts[words], ends[words])), own, window, phrase)
            text = [b" ".join(data[starts[w]:ends[w]].tobytes() for w in words[a:b + window]) for a, b in zip(found.first, found.last)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.piece.view(np.int64)), pa.array(chunk.column("id").to_numpy()[rows][found.row]),
                 pa.array(first[found.row] + found.first - own[found.row]), pa.array(text, pa.binary())],
                names=["phrase", "id", "first", "words"])

    return cut


def occurrences(pieces: list[list[int]], ids: list[int], window: int) -> Iterator[tuple[int, int, int]]:
    """Piece, first and last start of windows that also stand in a document with a smaller id.

    ``pieces`` are sequences of word numbers. Windows seen in several documents
    become the patterns of an automaton that all pieces are streamed through.
    """
    lowest: dict[tuple, int] = {}
    recurring: dict[tuple, int] = {}
    for piece, doc in zip(pieces, ids):
        for k in range(len(piece) - window + 1):
            words = tuple(piece[k:k + window])
            known = lowest.setdefault(words, doc)
            if known != doc:
                recurring[words] = lowest[words] = min(known, doc)
    if not recurring:
        return
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for words in recurring:
        automaton.add_word(words, lowest[words])
    automaton.make_automaton()
    for number, (piece, doc) in enumerate(zip(pieces, ids)):
        begin = end = None
        for at, first_doc in automaton.iter(tuple(piece)):
            if first_doc < doc:
                start = at - window + 1
                if end is not None and start != end + 1:
                    yield number, begin, end
                    begin = None
                begin, end = start if begin is None else begin, start
        if end is not None:
            yield number, begin, end


def _later_windows(window: int):
    """Find :func:`occurrences` in rows of phrase, id, first and words."""

    def find(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        numbers: dict[bytes, int] = {}
        pieces = [[numbers.setdefault(w, len(numbers) + 1) for w in row[3].split(b" ")] for row in rows]
        found = np.array(list(occurrences(pieces, [r[1] for r in rows], window)), np.int64).reshape(-1, 3)
        return found[:, 0], found[:, 1], found[:, 2]

    return find


def _shards(window: int):
    """Search shard by shard; rows come sorted by phrase."""
    later = _later_windows(window)

    def search(rows: list[tuple]) -> pa.RecordBatch:
        row, a, b = later(rows)
        ids, first = (np.array([r[k] for r in rows], np.int64)[row] for k in (1, 2))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, first + a, first + b)], names=["id", "first", "last"])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(rows) >= _SHARD_PIECES and row[0] != rows[-1][0]:
                    yield search(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield search(rows)

    return find


def remove_recurring_passages(docs: DataFrame, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> DataFrame:
    """Remove each word covered by ``window`` words that also stand in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that are
    left, joined by single spaces. A null text has no words, and a null ``doc_id``
    is smaller than all others. Rows that share a ``doc_id`` count as one document
    and lose words at the same places.
    """
    found = open_stretches(docs, word_tokens, window, phrase, within=False)
    pieces = with_ranges(docs, found.where("NOT repeated"), "inner").mapInArrow(
        _pieces(window, phrase), "phrase long, id long, first long, words binary")
    pieces, settled = divide_large_groups(pieces, word_spans, _later_windows(window), window, F.xxhash64)
    searched = pieces.repartition("phrase").sortWithinPartitions("phrase").mapInArrow(
        _shards(window), "id long, first long, last long")
    recurring = found.where("repeated").select("id", "first", "last").unionByName(settled).unionByName(searched)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            data, bounds = utf8_bytes(chunk.column("text"))
            starts, ends, word_rows = word_spans(data, bounds)
            limits = np.searchsorted(word_rows, np.arange(len(bounds)))
            rows, first, last = range_arrays(chunk)
            first, last = (np.minimum(limits[rows] + x, limits[rows + 1]) for x in (first, last + window))
            gone = covered(first, last, len(starts)) if len(rows) else np.zeros(len(starts), bool)
            removed = np.concatenate(([0], np.cumsum(gone)))
            kept = []
            for row, (a, b) in enumerate(zip(limits[:-1], limits[1:])):
                words = data[bounds[row]:bounds[row + 1]].tobytes().split()
                kept.append(b" ".join(words if removed[a] == removed[b] else [words[k] for k in np.flatnonzero(~gone[a:b])]).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(np.diff(limits)), pa.array(np.diff(removed[limits])), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_ranges(docs, recurring, "left").mapInArrow(
        remove, f"doc_id {id_type}, n_words long, n_removed long, kept string")
