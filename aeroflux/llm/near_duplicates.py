"""SimHash near-duplicates, found through the generalised pigeonhole principle.

Two fingerprints that differ in at most ``d`` bits, cut into parts, differ by at
most ``t`` bits in one part at least, whatever thresholds are chosen for the
parts, as long as the sum of all ``t + 1`` is ``d + 1``. So each part can be
looked up on its own. Bits that tend to agree are put into the same part, which
leaves the parts independent of each other, and thresholds are dealt out by
dynamic programming over the number of look-ups and candidates expected.

Equal fingerprints count once. Candidates that share a part are compared within
their group, and only links that connect something new leave it, so a group of
near copies yields as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.llm.text import text_chunks
from aeroflux.operators.graph import component_labels
from aeroflux.session import store

SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints of one group that are compared directly; larger groups are cut again.
DIRECT = 2048
# Larger groups than this are spread over several tasks before they are compared.
GROUP_ROWS = 1_000_000


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 values (seed 42) of a text's word shingles, A-Z in lower case."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(words, len(parts)) - 1:]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())], np.uint64)


def majority(hashes: list[np.ndarray]) -> np.ndarray:
    """One fingerprint per array: the bits that are set in over half of its values."""
    sizes = np.array([len(h) for h in hashes])
    result = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        values = np.concatenate(hashes)
        starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
        for bit in range(64):
            ones = np.add.reduceat(((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int32), starts)
            result[full] |= (2 * ones > sizes[full]).astype(np.uint64) << np.uint64(bit)
    return result


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every whole text; without words it is zero."""

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = majority([simhash(t, words) for t in chunk.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(prints, f"doc_id {id_type}, fingerprint long")


def _bits(values: np.ndarray) -> np.ndarray:
    return ((values.view(np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together, over all fingerprints (64 x 64)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64))
        for batch in batches:
            values = batch.column(0).to_numpy()
            for k in range(0, len(values), 1 << 16):
                bits = _bits(values[k:k + (1 << 16)])
                total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(total.ravel().astype(np.int64))], names=["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    result = np.zeros(4096)
    for row in cells.collect():
        result[row["cell"]] = row["n"]
    return result.reshape(64, 64)


def plan_parts(counts: np.ndarray, n: int, max_bits: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """Parts of the 64 bits with a threshold each, for ``n`` distinct fingerprints.

    A part may get no look-up at all. Tried are all numbers of parts up to
    ``max_bits + 1``; the cheapest plan by expected look-ups and candidates wins.
    """
    share = np.diag(counts) / max(n, 1)
    covariance = counts / max(n, 1) - np.outer(share, share)
    deviation = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(covariance / np.outer(deviation, deviation))
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for n_parts in range(1, max_bits + 2):
        free, parts = set(range(64)), []
        for k in range(n_parts):
            part = [max(free, key=lambda b: differ[b])]
            free.remove(part[0])
            while free and len(part) < 64 * (k + 1) // n_parts - 64 * k // n_parts:
                nearest = max(free, key=lambda b: alike[b, part].mean())
                part.append(nearest)
                free.remove(nearest)
            parts.append(sorted(part))
        # Cheapest way to deal out max_bits + 1 units, a part with u units having threshold u - 1.
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in parts:
            distance = np.array([1.0])  # of two fingerprints in this part
            for b in part:
                distance = np.convolve(distance, [1 - differ[b], differ[b]])
            new: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (cost, chosen) in plans.items():
                for units in range(max_bits + 2 - used):
                    lookups = sum(comb(len(part), e) for e in range(units))
                    price = cost + n * lookups + n * n * distance[:units].sum() / 50
                    if price < new.get(used + units, (float("inf"),))[0]:
                        new[used + units] = (price, [*chosen, *([(part, units - 1)] if units else [])])
            plans = new
        best = min(best, plans[max_bits + 1], key=lambda p: p[0])
    return best[1]


def _look_ups(parts: list[tuple[list[int], int]]):
    """Emit every fingerprint under each key at which it must be looked up."""
    masks = [(np.uint64(sum(1 << b for b in part)),
              np.array([sum(1 << b for b in flip) for e in range(limit + 1) for flip in combinations(part, e)], np.uint64))
             for part, limit in parts]

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 4096):
                values = batch.column(0).to_numpy()[k:k + 4096].view(np.uint64)
                for number, (mask, flips) in enumerate(masks):
                    keys = ((values & mask)[:, None] ^ flips).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), number, np.int32)), pa.array(keys.view(np.int64)),
                         pa.array(np.repeat(values, len(flips)).view(np.int64))], names=["part", "key", "fingerprint"])

    return emit


def links_within(values: np.ndarray, max_bits: int = MAX_BITS, turn: int = 0) -> Iterator[tuple[int, int]]:
    """Links between fingerprints at most ``max_bits`` apart that connect all that are connected.

    Large groups are cut by the value of each of ``max_bits + 1`` blocks of bits,
    one of which must be equal, and by other blocks again where that isn't enough.
    """
    if len(values) <= DIRECT or turn > 8:
        left = np.arange(len(values))
        while len(left):
            # Spread from one fingerprint to all that it reaches.
            front, left = left[:1], left[1:]
            while len(front) and len(left):
                near = np.bitwise_count(values[left] ^ values[front[0]]) <= max_bits
                for other in left[near]:
                    yield int(values[front[0]]), int(values[other])
                front, left = np.concatenate((front[1:], left[near])), left[~near]
        return
    width = 64 // (max_bits + 1)
    turned = (values << np.uint64(7 * turn)) | (values >> np.uint64((64 - 7 * turn) % 64)) if turn else values
    for block in range(max_bits + 1):
        key = (turned >> np.uint64(block * width)) & np.uint64((1 << width) - 1)
        order = np.argsort(key, kind="stable")
        for group in np.split(values[order], np.flatnonzero(np.diff(key[order])) + 1):
            if len(group) > 1:
                yield from links_within(group, max_bits, turn + 1)


def _group_links(max_bits: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by part and key; a group may span batches."""
        kept: list[np.ndarray] = []
        at: tuple[int, int] | None = None

        def finish() -> pa.RecordBatch:
            found = np.array(list(links_within(np.unique(np.concatenate(kept)), max_bits)), np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["SRC", "DST"])

        for batch in batches:
            part, key, values = (c.to_numpy() for c in batch.columns)
            if not len(part):
                continue
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(key) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(part)]):
                if (int(part[a]), int(key[a])) != at:
                    if sum(map(len, kept)) > 1:
                        yield finish()
                    kept, at = [], (int(part[a]), int(key[a]))
                kept.append(values[a:b].view(np.uint64))
        if sum(map(len, kept)) > 1:
            yield finish()

    return link


def _spread_groups(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Cut groups that are too large for one task by blocks of bits, one of which near pairs share."""
    width = 64 // (max_bits + 1)
    for turn in range(1, 8):
        large = store(keyed.groupBy("part", "key").count().where(F.col("count") > GROUP_ROWS).select("part", "key"), "large-groups")
        if large.isEmpty():
            return keyed
        turned = F.shiftleft("fingerprint", 5 * turn).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - 5 * turn))
        cut = keyed.join(large, ["part", "key"]).select(
            "part", "fingerprint", F.explode(F.array(*(
                F.xxhash64("key", F.lit(turn), F.lit(b), F.shiftrightunsigned(turned, b * width).bitwiseAND(F.lit((1 << width) - 1)))
                for b in range(max_bits + 1)))).alias("key"))
        keyed = store(keyed.join(large, ["part", "key"], "left_anti").unionByName(cut), "groups")
    return keyed


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Texts without
    words have fingerprint zero and are linked like any other. Rows with a null
    ``doc_id`` are linked too, but never name a component unless all its ids are null.
    """
    prints = store(fingerprints(docs, words), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    parts = plan_parts(bit_counts(distinct), distinct.count(), max_bits)
    keyed = distinct.select("fingerprint").mapInArrow(_look_ups(parts), "part int, key long, fingerprint long")
    keyed = _spread_groups(keyed, max_bits)
    links = (keyed.repartition("part", "key").sortWithinPartitions("part", "key")
             .mapInArrow(_group_links(max_bits), "SRC long, DST long"))
    labels = component_labels(links.distinct())
    grouped = distinct.join(labels, F.col("fingerprint") == F.col("NODE"), "left").select(
        "fingerprint", "first", F.coalesce("LABEL", "fingerprint").alias("LABEL"))
    smallest = grouped.groupBy("LABEL").agg(F.min("first").alias("component_id"))
    components = grouped.join(smallest, "LABEL").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that name their group of near-duplicates, columns unchanged.

    Of rows that repeat a ``doc_id`` all stay or none. Rows with a null id go
    unless their whole group has none.
    """
    groups = near_duplicate_groups(docs, words, max_bits)
    chosen = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("id")).distinct()
    return docs.select(F.struct("*").alias("doc")).join(
        chosen, F.col("doc.doc_id").eqNullSafe(F.col("id")), "left_semi").select("doc.*")
