"""Document fingerprints that tell how much two versions of a text differ.

A fingerprint is an invertible Bloom lookup table over the digests of a text's
paragraphs. Subtracting the tables of two versions leaves only the paragraphs
that differ, and peeling recovers their digests: a cell that holds one digest
shows it, and taking it out of its other cells lays open the next. A table that
is too small for the difference doesn't peel to the end; then a larger pair of
tables is used, until one does.

Paragraphs are lines, cut further so that an edit in a long line touches a small
part of it only: after punctuation marks and, as not every text or script has
these, at places that the bytes before them choose. What is still long, such as
one word over and over, is cut at even steps. Repeated paragraphs count as often
as they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.llm.text import RangeHash, mix, rows_of, utf8_bytes

CELLS = 12  # of the published fingerprint
FIRST_CELLS = 192  # of the tables that are compared first; each larger table has four times as many
TABLES = 3  # each digest has one cell in each third of the table
LONGEST = 20  # bytes of a paragraph
COMPARED_AT_ONCE = 1 << 20  # characters of text; the tables then stay small enough to be fast
# One in so many places is chosen by a hash of the bytes before it.
_CHOSEN, _BYTES_BEFORE = 32, 8
_ENDS = np.isin(np.arange(256), list(b"\n.,;:!?"))


def paragraph_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Digest of every paragraph and the text that it belongs to.

    The digest covers the paragraph's bytes and how many equal ones came before.
    """
    data, bounds = utf8_bytes(pa.array(texts, pa.string()))
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = RangeHash(data)
    before = np.flatnonzero(hashes.sliding(_BYTES_BEFORE) % np.uint64(_CHOSEN) == 0)
    before = before[rows_of(before, bounds) == rows_of(before + _BYTES_BEFORE - 1, bounds)]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[1:] = _ENDS[data]
    first[bounds] = first[before + _BYTES_BEFORE] = True
    starts = np.flatnonzero(first[:-1])
    parts = -(-np.diff(starts, append=len(data)) // LONGEST)
    starts = np.repeat(starts, parts) + LONGEST * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    rows = rows_of(starts, bounds)
    digests = hashes(starts, np.append(starts[1:], len(data)))
    order = np.lexsort((digests, rows))
    rows, digests = rows[order], digests[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (digests[1:] != digests[:-1])
    place = np.arange(len(order))
    earlier = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(digests + earlier.astype(np.uint64)), rows


class Tables:
    """Lookup tables of many texts side by side, all with the same number of cells."""

    def __init__(self, n: int, cells: int):
        self.cells = cells
        self.counts = np.zeros(n * cells, np.int64)
        self.digests = np.zeros(n * cells, np.uint64)
        self.checks = np.zeros(n * cells, np.uint64)

    def add(self, digests: np.ndarray, rows: np.ndarray, signs: np.ndarray | int = 1) -> np.ndarray:
        """Add digests to the tables of their texts; returns the cells that changed."""
        third, changed = self.cells // TABLES, []
        for k in range(TABLES):
            at = rows * self.cells + k * third + (mix(digests + np.uint64(k + 1)) % np.uint64(third)).astype(np.int64)
            np.add.at(self.counts, at, signs)
            np.bitwise_xor.at(self.digests, at, digests)
            np.bitwise_xor.at(self.checks, at, mix(~digests))
            changed.append(at)
        return np.concatenate(changed)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digests that are left, the text of each, and which texts peeled to the end."""
        found_digests, found_rows = [], []
        changed = np.flatnonzero(self.counts)
        while True:
            changed = changed[np.abs(self.counts[changed]) == 1]
            single = changed[self.checks[changed] == mix(~self.digests[changed])]
            if not len(single):
                break
            rows, digests, signs = single // self.cells, self.digests[single], self.counts[single]
            order = np.lexsort((digests, rows))
            first = np.ones(len(order), dtype=bool)
            first[1:] = (np.diff(rows[order]) != 0) | (digests[order][1:] != digests[order][:-1])
            order = order[first]
            changed = self.add(digests[order], rows[order], -signs[order])
            found_digests.append(digests[order])
            found_rows.append(rows[order])
        empty = (self.counts == 0) & (self.digests == 0)
        done = empty.reshape(-1, self.cells).all(axis=1)
        if not found_rows:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), done
        return np.concatenate(found_digests), np.concatenate(found_rows), done

    def text(self) -> list[str]:
        """Each table as hex digits: count, digest and check of every cell."""
        cells = np.zeros(len(self.counts), dtype=[("n", ">u4"), ("digest", ">u8"), ("check", ">u4")])
        cells["n"], cells["digest"], cells["check"] = self.counts, self.digests, self.checks >> np.uint64(32)
        data, size = cells.tobytes().hex(), self.cells * cells.itemsize * 2
        return [data[k:k + size] for k in range(0, len(data), size)]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Share of paragraphs that text k of ``a`` and text k of ``b`` have in common, of all in either.

    1 for texts with equal paragraphs, 0 for texts with none in common.
    """
    differing = np.zeros(n, np.int64)
    open_texts, cells = np.arange(n), FIRST_CELLS
    while len(open_texts):
        place = np.full(n, -1)
        place[open_texts] = np.arange(len(open_texts))
        tables = Tables(len(open_texts), cells)
        for (digests, rows), sign in ((a, 1), (b, -1)):
            used = place[rows] >= 0
            tables.add(digests[used], place[rows[used]], sign)
        _, rows, done = tables.peel()
        recovered = np.bincount(rows, minlength=len(open_texts))
        differing[open_texts[done]] = recovered[done]
        open_texts, cells = open_texts[~done], cells * 4
    total = np.bincount(a[1], minlength=n) + np.bincount(b[1], minlength=n)
    return np.where(total == 0, 1.0, (total - differing) / np.maximum(total + differing, 1))


def _compare(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [t[:len(t) - len(t) // 2] + f[:len(t) // 2] for t, f in zip(texts, following)]
    n, prints = len(texts), []
    # Each text but the last is followed by the next one of these, so all are hashed once.
    digests, rows = paragraph_digests([*texts, following[-1]])
    own, after = (digests[rows < n], rows[rows < n]), (digests[rows > 0], rows[rows > 0] - 1)
    other = paragraph_digests(edited)
    for digests, rows in (own, other):
        tables = Tables(n, CELLS)
        tables.add(digests, rows)
        prints.append(tables.text())
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(t) for t in texts], pa.int64()),
         pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
         pa.array(prints[0]), pa.array(prints[1]),
         pa.array(likeness(own, other, n)), pa.array(likeness(own, after, n))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next of its range; a range ends with a row that only follows."""
    ids: list = []
    texts: list[str] = []
    size, at, closed, top = 0, None, True, ""
    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        for bucket, ahead, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("bucket", "ahead", "doc_id", "text"))):
            text = text or ""
            if ahead and closed and bucket == at:
                continue  # further rows with the id that follows
            if ids and (ahead or size > COMPARED_AT_ONCE):
                yield _compare(pa.array(ids, id_type), texts, [*texts[1:], text])
                ids, texts, size = [], [], 0
            top = text if bucket != at else top
            at, closed = bucket, bool(ahead)
            if not ahead:
                ids.append(doc_id)
                texts.append(text)
                size += len(text) + FIRST_CELLS  # short texts need tables, too
    if ids:  # no id is known, so all rows are in one range that goes round
        yield _compare(pa.array(ids, id_type), texts, [*texts[1:], top])


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited version, and compare them.

    The next document is the one with the next smaller ``doc_id``, after the last
    the first; rows with equal ids follow each other by text, and null ids come
    last. The edited text has its last half replaced by as many characters from
    the start of the next text. Null texts are empty.

    Texts are shuffled once, into ranges of ids. The first row of each range is
    also sent to the range before it, whose last row needs it.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    n_ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    firsts = docs.where("doc_id IS NOT NULL").approxQuantile("doc_id", [k / n_ranges for k in range(1, n_ranges)], 0.1 / n_ranges)
    about = np.array(sorted({min(int(x), np.iinfo(np.int64).max) for x in firsts}), np.int64)

    def largest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.full(len(about) + 1, np.iinfo(np.int64).min)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            np.maximum.at(found, np.searchsorted(about, ids), ids)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["range", "largest"])

    # Quantiles are doubles and need not be ids. Each range ends with the largest id in it.
    ends = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).mapInArrow(largest, "range long, largest long")
    firsts = np.array(sorted({r[0] for r in ends.groupBy("range").agg(F.max("largest")).select("max(largest)").collect()}
                             - {np.iinfo(np.int64).min}), np.int64)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "ahead", "doc_id", "text"]
        for batch in batches:
            ids = batch.column("doc_id")
            values, known = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
            # Range k has the ids up to firsts[k] and above firsts[k - 1]; null ids are in the lowest.
            bucket = np.where(known, np.searchsorted(firsts, values), 0)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(np.zeros(len(ids), bool)), *batch.columns], names=names)
            first = np.flatnonzero(known & np.isin(values, firsts) if len(firsts) else np.arange(len(ids)) < 0)
            if len(first):
                before = (bucket[first] + 1) % len(firsts)
                rows = batch.take(pa.array(first))
                yield pa.RecordBatch.from_arrays([pa.array(before), pa.array(np.ones(len(first), bool)), *rows.columns], names=names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.mapInArrow(deal, f"bucket long, ahead boolean, doc_id {id_type}, text string")
    return (dealt.repartition("bucket")
            .sortWithinPartitions("bucket", "ahead", F.desc_nulls_last("doc_id"), "text")
            .mapInArrow(_pairs, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string,"
                                " edited_fingerprint string, near_edited double, near_next double"))
