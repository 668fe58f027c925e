"""Remove every long string that already occurred earlier in the corpus.

A suffix array puts equal strings next to each other. Suffixes begin at places
chosen by content (see :mod:`aeroflux.llm.repeats`); those whose surroundings
repeat whole are settled beforehand. Sampled splitters deal the rest out to
ranges by their leading bytes. Each range sorts the strings around its suffixes
by multikey quicksort, eight bytes at a time, and only ties go on to the next
eight. The splitters never part suffixes with equal leading bytes, so no string
continues past the end of a range. Where very many suffixes have the same leading
bytes, each string around them is dealt out by all of its own bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.llm.repeats import byte_tokens, divide_large_groups, open_stretches, range_arrays, stretches, with_ranges
from aeroflux.llm.text import RangeHash, covered, text_chunks, utf8_bytes

WINDOW_BYTES = 100
PIECE_BYTES = 32
# Suffixes whose surroundings are sorted at once.
_SORTED_SUFFIXES = 8192


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each string ``data[start:start + length]`` that occurs twice or more; -1 for others."""
    words = -(-length // 8)
    padded = np.concatenate((data, np.zeros(8 * words, np.uint8)))
    group, tied = np.full(len(starts), -1), np.arange(len(starts))
    level = np.zeros(len(starts), np.int64)
    for k in range(words):
        width = min(8, length - 8 * k)
        key = np.zeros((len(tied), 8), np.uint8)
        key[:, :width] = np.lib.stride_tricks.sliding_window_view(padded, width)[starts[tied] + 8 * k]
        key = key.view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((key, level))
        tied, key, level = tied[order], key[order], level[order]
        new = np.ones(len(tied), dtype=bool)
        new[1:] = (level[1:] != level[:-1]) | (key[1:] != key[:-1])
        alone = new & np.append(new[1:], True)
        level = np.cumsum(new)[~alone]
        tied = tied[~alone]
    group[tied] = level
    return group


def _suffixes(window: int, piece: int):
    """Cut the open stretches out of their texts, with the leading bytes of the suffix in each."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            data, bounds = utf8_bytes(chunk.column("text"))
            rows, first, last = range_arrays(chunk)
            inside = bounds[rows] + last + window <= bounds[rows + 1]  # else from another row with this id
            rows, first, last = rows[inside], first[inside], last[inside]
            sizes = last - first + window
            ends = np.cumsum(sizes)
            limits = np.concatenate(([0], ends))
            around = data[np.repeat(bounds[rows] + first - limits[:-1], sizes) + np.arange(limits[-1])]
            found = stretches(RangeHash(around), limits, window, piece)
            lead = np.lib.stride_tricks.sliding_window_view(around, 16)[found.at] if len(found.at) else np.zeros((0, 16), np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes() for x in lead], pa.binary()), pa.array(chunk.column("id").to_numpy()[rows][found.row]),
                 pa.array(first[found.row] + found.first - limits[found.row]),
                 pa.array([around[a:b + window].tobytes() for a, b in zip(found.first, found.last)], pa.binary())],
                names=["lead", "id", "first", "around"])

    return cut


def _byte_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every byte."""
    starts = np.arange(len(data))
    return starts, starts + 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _later_windows(window: int):
    """Find windows that occur at an earlier place, in rows of leading bytes, id, first and surroundings."""

    def find(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        _, ids, first, around = zip(*rows)
        sizes = np.array([len(x) for x in around])
        limits = np.concatenate(([0], np.cumsum(sizes)))
        windows = sizes - window + 1
        row = np.repeat(np.arange(len(rows)), windows)
        step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        ids, first = np.array(ids)[row], np.array(first)[row] + step
        group = equal_strings(np.frombuffer(b"".join(around), np.uint8), limits[row] + step, window)
        tied = np.flatnonzero(group >= 0)
        tied = tied[np.lexsort((first[tied], ids[tied], group[tied]))]
        new = np.ones(len(tied), dtype=bool)
        new[1:] = np.diff(group[tied]) != 0
        top = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))] if len(tied) else tied
        again = np.sort(tied[(ids[tied] != ids[top]) | (first[tied] != first[top])])
        # Neighbouring windows of a stretch become one range.
        begin = np.ones(len(again), dtype=bool)
        begin[1:] = (np.diff(again) != 1) | (np.diff(row[again]) != 0)
        end = np.append(begin[1:], True)[:len(again)]
        return row[again[begin]], step[again[begin]], step[again[end]]

    return find


def _sorted_ranges(window: int):
    """Search range by range; rows come sorted by their leading bytes."""
    later = _later_windows(window)

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        row, a, b = later(rows)
        ids, first = (np.array([r[k] for r in rows], np.int64)[row] for k in (1, 2))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, first + a, first + b)], names=["id", "first", "last"])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(rows) >= _SORTED_SUFFIXES and row[0] != rows[-1][0]:
                    yield compare(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield compare(rows)

    return find


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, piece: int = PIECE_BYTES) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further up in the
    same one. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept``, the bytes that are left. A null text is empty, and a null ``doc_id``
    is smaller than all others. ``doc_id`` should be unique; rows that share one
    count as one document, so exact copies under one id keep each other.
    """
    found = open_stretches(docs, byte_tokens, window, piece, within=True)
    suffixes = with_ranges(docs, found.where("NOT repeated"), "inner").mapInArrow(
        _suffixes(window, piece), "lead binary, id long, first long, around binary")
    suffixes, settled = divide_large_groups(suffixes, _byte_spans, _later_windows(window), window, F.col)
    compared = suffixes.repartitionByRange("lead").sortWithinPartitions("lead").mapInArrow(
        _sorted_ranges(window), "id long, first long, last long")
    repeated = found.where("repeated").select("id", "first", "last").unionByName(settled).unionByName(compared)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            data, bounds = utf8_bytes(chunk.column("text"))
            rows, first, last = range_arrays(chunk)
            first, last = (np.minimum(bounds[rows] + x, bounds[rows + 1]) for x in (first, last + window))
            gone = covered(first, last, len(data)) if len(rows) else np.zeros(len(data), bool)
            begins = gone & ~np.append(False, gone[:-1])[:len(gone)]
            begins[bounds[:-1][bounds[:-1] < len(data)]] |= gone[bounds[:-1][bounds[:-1] < len(data)]]
            removed, spans = (np.concatenate(([0], np.cumsum(x))) for x in (gone, begins))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(removed[bounds])),
                 pa.array(np.diff(spans[bounds])), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_ranges(docs, repeated, "left").mapInArrow(
        remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
