"""Quality rules: reject texts that are short or repeat themselves.

Repetition is measured with a suffix array over the words of each document.
Suffixes that share their first eight words are neighbours in it, and the
longest common prefix of neighbours gives every maximal repeated run of words.
The union of the runs is the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aeroflux.llm.text import RangeHash, covered, rows_of, sums_between, text_chunks, utf8_bytes, whole_hashes, word_spans

MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEATED_PERCENT = 30
# Limits on maximal repeats, as shares of the text's bytes.
MAX_COVERED_SHARE = 0.3
MAX_LONGEST_SHARE = 0.2

SYMBOLS = "#*$%&|<>"

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = (", ".join(f"{name} long" for name in _MEASURES)
          + ", base_failed boolean, covered_share double, longest_repeat_words long,"
          " longest_share double, kept boolean")


def _first_places(changed: np.ndarray) -> np.ndarray:
    """For a sorted run of keys, the place where each one's group begins."""
    return np.maximum.accumulate(np.where(changed, np.arange(len(changed)), 0))


def word_repeats(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the suffix array of each row's words that share a long prefix.

    Returns the two start positions and the length of the common prefix, for
    every pair of neighbours that agree in ``REPEAT_WORDS`` words or more.
    ``ids`` holds a number per word and ``rows`` its document; suffixes end with
    their document. The array is built by prefix doubling, and only suffixes
    that still tie are sorted again.
    """
    n = len(ids)
    order = np.lexsort((ids, rows))
    changed = np.ones(n, dtype=bool)
    changed[1:] = (ids[order][1:] != ids[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = _first_places(changed)
    levels, step = [rank], 1
    tied = order[~(changed & np.append(changed[1:], True))]
    while len(tied):
        after = tied + step
        inside = after < n
        inside[inside] = rows[after[inside]] == rows[tied[inside]]
        second = np.where(inside, rank[np.minimum(after, n - 1)], -1)
        by = np.lexsort((second, rank[tied]))
        tied, second = tied[by], second[by]
        first = rank[tied]
        group = np.ones(len(tied), dtype=bool)
        group[1:] = first[1:] != first[:-1]
        changed = group.copy()
        changed[1:] |= second[1:] != second[:-1]
        rank = rank.copy()
        rank[tied] = first + _first_places(changed) - _first_places(group)
        levels.append(rank)
        tied = tied[~(changed & np.append(changed[1:], True))]
        step *= 2
    least = REPEAT_WORDS.bit_length() - 1  # level of ranks by the first REPEAT_WORDS words
    if len(levels) <= least:
        return (np.zeros(0, np.int64),) * 3
    suffixes = np.argsort(rank)
    alike = levels[least][suffixes]
    pair = np.flatnonzero(alike[1:] == alike[:-1])
    left, right = suffixes[pair], suffixes[pair + 1]
    a, b, length = left.copy(), right.copy(), np.zeros(len(pair), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = (a < n) & (b < n)
        x, y = np.minimum(a, n - 1), np.minimum(b, n - 1)
        same = inside & (levels[k][x] == levels[k][y]) & (rows[x] == rows[left]) & (rows[y] == rows[right])
        moved = np.where(same, 1 << k, 0)
        a, b, length = a + moved, b + moved, length + moved
    return left, right, length


def _duplicate_lines(data: np.ndarray, bounds: np.ndarray, hashes: RangeHash,
                     word_starts: np.ndarray) -> np.ndarray:
    """Lines per row that hold a word and equal an earlier line of the row."""
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1][bounds[:-1] < bounds[1:]], breaks + 1)
    starts = starts[starts < len(data)]
    if not len(starts):
        return np.zeros(len(bounds) - 1, np.int64)
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10)
    has_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    rows, digest = rows_of(starts, bounds), whole_hashes(data, hashes, starts, ends)
    order = np.lexsort((digest, rows))
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (rows[order][1:] == rows[order][:-1]) & (digest[order][1:] == digest[order][:-1])
    return np.bincount(rows[order][again], minlength=len(bounds) - 1)


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of ``SCHEMA`` for every text of an Arrow string column."""
    data, bounds = utf8_bytes(texts)
    n = len(bounds) - 1
    starts, ends, rows = word_spans(data, bounds)
    hashes = RangeHash(data)
    n_words = np.bincount(rows, minlength=n)
    letters = (data & 0xC0) != 0x80
    inside = covered(starts, ends, len(data)) if len(starts) else np.zeros(len(data), bool)
    symbols = np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8))

    left, right, length = word_repeats(whole_hashes(data, hashes, starts, ends), rows)
    repeated = covered(np.concatenate((left, right)), np.concatenate((left, right)) + np.tile(length, 2),
                       len(starts)) if len(left) else np.zeros(len(starts), bool)
    size = np.bincount(rows, weights=ends - starts, minlength=n)
    repeated_size = np.bincount(rows, weights=(ends - starts) * repeated, minlength=n)
    longest, longest_size = np.zeros(n, np.int64), np.zeros(n)
    np.maximum.at(longest, rows[left], length)
    word_bytes = np.concatenate(([0], np.cumsum(ends - starts)))
    np.maximum.at(longest_size, rows[left], word_bytes[left + length] - word_bytes[left])

    n_repeat_words = np.bincount(rows, weights=repeated, minlength=n).astype(np.int64)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)
    covered_share = repeated_size / np.maximum(size, 1)
    longest_share = longest_size / np.maximum(size, 1)
    return {
        "n_words": n_words,
        "word_chars": sums_between(letters & inside, bounds),
        "n_symbols": sums_between(symbols, bounds),
        "n_dup_lines": _duplicate_lines(data, bounds, hashes, starts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "covered_share": covered_share,
        "longest_repeat_words": longest,
        "longest_share": longest_share,
        "kept": ~base_failed & (covered_share <= MAX_COVERED_SHARE) & (longest_share <= MAX_LONGEST_SHARE),
    }


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        measures = measure_texts(chunk.column("text"))
        yield pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), *(pa.array(x) for x in measures.values())],
            names=["doc_id", *measures])


def quality_measures(docs: DataFrame) -> DataFrame:
    """Measure every text and decide whether it is kept.

    Returns ``doc_id`` and the columns of ``SCHEMA``. A null or empty text has no
    words, fails the base rules and is not kept. Repeated rows are judged one by
    one, alike. Every task works on its own rows; nothing is shuffled.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_measured, f"doc_id {id_type}, {SCHEMA}")


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the quality rules, columns unchanged."""
    return docs.mapInArrow(_good_rows, docs.schema)


def _good_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        yield chunk.filter(pa.array(measure_texts(chunk.column("text"))["kept"]))
