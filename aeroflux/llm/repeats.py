"""Places where repeated passages must show, chosen by content alone.

Whether a window of a sequence occurs elsewhere can't be asked for every window
of a large corpus. So each window is represented by one short piece in it, the
one with the smallest hash: equal windows have equal pieces at equal places, and
neighbouring windows mostly share theirs. A stretch is a run of windows with the
same piece. Stretches are what is shuffled, a few for every hundred bytes.

Stretches that are equal as a whole are settled by their hashes: all but the
first occur earlier. What is left are different stretches with the same piece,
as at the ends of a repeated passage. Only those are open, and the callers
compare their text. A piece with very many of them, such as one in a common
footer, has its windows dealt out one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroflux.llm.text import CHUNK_BYTES, RangeHash, covered, mix, rows_of, text_chunks, utf8_bytes, word_spans
from aeroflux.session import store

# More stretches with the same piece than this are not compared in one task.
GROUP_ROWS = 1024
# Stretches of large groups that are searched at once for windows that recur among them.
_BLOCK_ROWS = 4096
_PLACE_BITS = np.uint64(31)  # a text is shorter than 2**31


class Stretches(NamedTuple):
    """Runs of window starts that share a piece."""

    piece: np.ndarray  # hash of the piece
    whole: np.ndarray  # hash of everything that the windows cover, and where the piece is in it
    row: np.ndarray
    first: np.ndarray  # start of the first window
    last: np.ndarray  # start of the last window
    at: np.ndarray  # start of the piece


def stretches(hashes: RangeHash, bounds: np.ndarray, window: int, piece: int) -> Stretches:
    """All windows of ``window`` tokens within each row, grouped by their piece of ``piece`` tokens."""
    n = int(bounds[-1])
    if n < window:
        return Stretches(*(np.zeros(0, t) for t in (np.uint64, np.uint64, *[np.int64] * 4)))
    order = (hashes.sliding(piece) & ~((np.uint64(1) << _PLACE_BITS) - np.uint64(1))) | np.arange(n - piece + 1, dtype=np.uint64)
    width, done = window - piece + 1, 1
    while 2 * done <= width:
        order = np.minimum(order[:-done], order[done:])
        done *= 2
    if done < width:
        order = np.minimum(order[:done - width], order[width - done:])
    at = (order & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    fits = ~covered(np.maximum(bounds[:-1], bounds[1:] - window + 1), bounds[1:], n)[:len(at)]
    starts = np.flatnonzero(fits)
    if not len(starts):
        return stretches(hashes, np.array([0, 0]), window, piece)
    at = at[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (np.diff(starts) != 1)
    first, last = starts[new], starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]
    at = at[new]
    whole = mix(hashes(first, last + window) + (at - first).astype(np.uint64))
    return Stretches(hashes(at, at + piece), whole, rows_of(first, bounds), first, last, at)


Tokens = Callable[[np.ndarray, np.ndarray], tuple[RangeHash, np.ndarray]]

_NAMES = ["piece", "whole", "id", "first", "last", "repeated"]
_SCHEMA = "piece long, whole long, id long, first long, last long, repeated boolean"


def byte_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[RangeHash, np.ndarray]:
    """Every byte is a token."""
    return RangeHash(data), bounds


def word_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[RangeHash, np.ndarray]:
    """Every word is a token."""
    starts, ends, rows = word_spans(data, bounds)
    return RangeHash(RangeHash(data)(starts, ends)), np.searchsorted(rows, np.arange(len(bounds)))


def row_id() -> Column:
    """``doc_id`` as a number that is never null; a missing one is smaller than all others."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))


def _repeated(whole: np.ndarray, ids: np.ndarray, first: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """An order by whole stretch and place, and in it, which stretches occur at an earlier place.

    Unless ``within``, only places in documents with a smaller id are earlier.
    """
    order = np.lexsort((first, ids, whole))
    whole, ids, first = whole[order], ids[order], first[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = whole[1:] != whole[:-1]
    top = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = ids != ids[top]
    return order, (later | (first != first[top])) if within else later


def open_stretches(docs: DataFrame, tokens: Tokens, window: int, piece: int, within: bool) -> DataFrame:
    """Stretches that are repeated as a whole, and those that must be compared.

    Returns ``id``, ``first`` and ``last`` (token numbers in the document) and
    ``repeated``. Every task settles the copies among its own texts, so that a
    passage in every document is shuffled once per task and not once per copy.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=2 * CHUNK_BYTES):
            hashes, bounds = tokens(*utf8_bytes(chunk.column("text")))
            found = stretches(hashes, bounds, window, piece)
            ids = chunk.column("id").to_numpy()[found.row]
            first, last = found.first - bounds[found.row], found.last - bounds[found.row]
            order, repeated = _repeated(found.whole, ids, first, within)
            key = np.where(repeated, mix(first[order].astype(np.uint64)), found.piece[order])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(found.whole[order].view(np.int64)), pa.array(ids[order]),
                 pa.array(first[order]), pa.array(last[order]), pa.array(repeated)], names=_NAMES)

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([(n, pa.bool_() if n == "repeated" else pa.int64()) for n in _NAMES]))
        known = table.filter(table["repeated"]).select(_NAMES[2:])
        yield from known.to_batches(1 << 16)
        table = table.filter(pc.invert(table["repeated"]))
        pieces, whole, ids, first, last = (table[n].to_numpy() for n in _NAMES[:5])
        order, repeated = _repeated(whole, ids, first, within)
        # A piece is open if its stretches differ.
        by = np.lexsort((whole, pieces))
        new = np.ones(len(by), dtype=bool)
        new[1:] = pieces[by][1:] != pieces[by][:-1]
        group = np.cumsum(new) - 1
        differ = np.zeros(int(group[-1]) + 1 if len(group) else 0, dtype=bool)
        differ[group[1:][~new[1:] & (whole[by][1:] != whole[by][:-1])]] = True
        is_open = np.zeros(len(by), dtype=bool)
        is_open[by] = differ[group]
        used = repeated | is_open[order]
        order, repeated = order[used], repeated[used]
        result = pa.table([ids[order], first[order], last[order], repeated], names=_NAMES[2:])
        yield from result.to_batches(1 << 16)

    cut_up = docs.select(row_id().alias("id"), "text").mapInArrow(cut, _SCHEMA)
    return store(cut_up.repartition("piece").mapInArrow(settle, "id long, first long, last long, repeated boolean"), "stretches")


Spans = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
Later = Callable[[list[tuple]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def divide_large_groups(groups: DataFrame, spans: Spans, later: Later, window: int,
                        own_key: Callable[[str], Column]) -> tuple[DataFrame, DataFrame]:
    """Replace the stretches of large groups by single windows, which only equal windows must meet.

    ``groups`` has a key, ``id``, ``first`` and the text of each stretch. ``spans``
    finds the tokens in texts, and ``own_key`` makes the key of a window from its
    text. ``later`` returns stretch, first and last start of the windows that occur
    earlier among the given rows. Every task settles those, so that a window in
    every document is sent on once per task and not once per copy. Returns the new
    groups and the ranges (``id``, ``first`` and ``last``) that are settled.
    """
    key, _, _, text = groups.columns
    names = ["id", "first", "last", text]

    def divide(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        _, ids, first, texts = zip(*rows)
        ids, first = np.array(ids, np.int64), np.array(first, np.int64)
        row, a, b = later(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[row]), pa.array(first[row] + a), pa.array(first[row] + b), pa.nulls(len(row), pa.binary())], names=names)
        data = b"".join(texts)
        starts, ends, token_rows = spans(np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, texts)]))
        limits = np.searchsorted(token_rows, np.arange(len(rows)))
        settled = covered(limits[row] + a, limits[row] + b + 1, len(starts))
        at = np.flatnonzero((token_rows[:len(starts) - window + 1] == token_rows[window - 1:]) & ~settled[:len(starts) - window + 1])
        for part in np.array_split(at, len(at) // (1 << 16) + 1):
            row = token_rows[part]
            windows = [data[x:y] for x, y in zip(starts[part].tolist(), ends[part + window - 1].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(first[row] + part - limits[row]), pa.nulls(len(part), pa.int64()),
                 pa.array(windows, pa.binary())], names=names)

    def divide_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                if len(rows) == _BLOCK_ROWS:
                    yield from divide(rows)
                    rows = []
        if rows:
            yield from divide(rows)

    groups = store(groups, "groups")
    large = store(groups.groupBy(key).count().where(F.col("count") > GROUP_ROWS).select(key), "large-groups")
    divided = store(groups.join(large, key, "left_semi").mapInArrow(
        divide_all, f"id long, first long, last long, {text} binary"), "windows")
    windows = divided.where("last IS NULL").select(own_key(text).alias(key), "id", "first", text)
    return groups.join(large, key, "left_anti").unionByName(windows), divided.where("last IS NOT NULL").select("id", "first", "last")


def with_ranges(docs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """``id``, ``doc_id``, ``text`` and ``ranges``, an array of all ``first`` and ``last`` of the document."""
    ranges = ranges.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return docs.select(row_id().alias("id"), "doc_id", "text").join(ranges, "id", how)


def range_arrays(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last of all ranges in a chunk of :func:`with_ranges`."""
    ranges = chunk.column("ranges")
    sizes = pc.fill_null(pc.list_value_length(ranges), 0).to_numpy(zero_copy_only=False)
    flat = ranges.flatten()
    return np.repeat(np.arange(chunk.num_rows), sizes), flat.field("first").to_numpy(), flat.field("last").to_numpy()
