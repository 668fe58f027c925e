"""Mix sources to target weights, repeating documents where a source is short.

A document may belong to several sources. Documents are summed up by the set of
sources that they belong to, and a minimum-cost flow routes the words of each
set to the quotas of its sources: the first pass over a text is free, every
further pass costs more. Only the sums go through the driver, one row per set.

Which documents are taken follows from a seeded hash, so reruns agree and no
global sort is needed: a set's documents are taken up to a cut in hash order,
and single documents of the right size close the gap that is left.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from aeroflux.llm.text import WORD_PATTERN, text_chunks, utf8_bytes, word_spans
from aeroflux.session import BROADCAST_MAX_ROWS

MAX_PASSES = 3
SEED = 17
_BUCKET_BITS = 12


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        data, bounds = utf8_bytes(chunk.column("text"))
        n = np.bincount(word_spans(data, bounds)[2], minlength=chunk.num_rows)
        yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), chunk.column("sources"), pa.array(n)],
                                         names=["doc_id", "sources", "size"])


def document_sizes(docs: DataFrame, sources: Column) -> DataFrame:
    """``doc_id``, ``sources`` (a sorted array of names) and ``size`` in words; a null text has none."""
    named = docs.select("doc_id", F.array_sort(F.array_distinct(sources)).alias("sources"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return named.mapInArrow(_sizes, f"doc_id {id_type}, sources array<string>, size long")


def weighted_targets(source_sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
                     max_passes: int = MAX_PASSES) -> dict[str | None, float]:
    """Share all words among sources by weight, none above ``max_passes`` times its size.

    What a full source can't take is shared again among the others by weight.
    """
    targets: dict[str | None, float] = {}
    left, open_sources = float(sum(source_sizes.values())), set(source_sizes)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > max_passes * source_sizes[s]}
        for s in full or open_sources:
            targets[s] = float(max_passes * source_sizes[s]) if full else unit * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route_words(capacity: Mapping[tuple, int], quotas: Mapping[str | None, int],
                max_passes: int = MAX_PASSES) -> dict[tuple, dict[str | None, int]]:
    """Minimum-cost flow from sets of sources to quotas.

    ``capacity`` has the words of one pass over each set's documents. Passes cost
    more the later they are, and nothing else costs, so a cheapest flow results
    from filling the quotas as far as one pass goes, then two, and so on, where
    words may be routed anew at any time.
    """
    flow: dict[tuple, dict[str | None, int]] = {p: dict.fromkeys(p, 0) for p in capacity}
    room = dict(quotas)
    users: dict[str | None, list[tuple]] = {s: [] for s in quotas}
    for p in capacity:
        for s in p:
            users[s].append(p)
    for _ in range(max_passes):
        spare = dict(capacity)
        for start in capacity:
            while spare[start]:
                # Breadth-first search for a source with room; sets may hand over words of a source.
                came: dict = {("set", start): None}
                queue, end = deque([("set", start)]), None
                while queue and end is None:
                    kind, at = queue.popleft()
                    steps = (("source", s) for s in at) if kind == "set" else (("set", p) for p in users[at] if flow[p][at])
                    for step in steps:
                        if step not in came:
                            came[step] = (kind, at)
                            queue.append(step)
                            if step[0] == "source" and room[step[1]]:
                                end = step
                                break
                if end is None:
                    break
                path = [end]
                while came[path[-1]]:
                    path.append(came[path[-1]])
                path.reverse()
                hops = list(zip(path, path[1:]))
                amount = min([spare[start], room[end[1]], *(flow[b[1]][a[1]] for a, b in hops if a[0] == "source")])
                for a, b in hops:
                    if a[0] == "set":
                        flow[a[1]][b[1]] += amount
                    else:
                        flow[b[1]][a[1]] -= amount
                spare[start] -= amount
                room[end[1]] -= amount
    return flow


def _order() -> tuple[Column, Column]:
    """The seeded place of a document: its bucket, and its order within it."""
    place = F.xxhash64(F.lit(SEED), "doc_id")
    return F.shiftrightunsigned(place, 64 - _BUCKET_BITS), F.struct(place.alias("place"), "doc_id")


_PLAN = "sources array<string>, passes long, rest long"


def _copies() -> Column:
    """How often a document is taken, from the plan of its set of sources."""
    bucket, order = _order()
    one_more = (bucket < F.col("cut_bucket")) | ((bucket == F.col("cut_bucket")) & (order <= F.col("cut")))
    picked = F.array_contains("picked", F.col("doc_id"))
    return F.col("passes") + F.coalesce(one_more | picked, one_more, picked, F.lit(False)).cast("long")


def _by_set(rows: DataFrame, n_sets: int) -> DataFrame:
    """Broadcast ``rows``, at most one per set of sources, unless there are very many sets.

    The documents then stay where they are, however many of them one source has.
    """
    return F.broadcast(rows) if n_sets <= BROADCAST_MAX_ROWS else rows


def plan_mix(sized: DataFrame, quotas: Mapping[str | None, int], max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per set of sources that says which of its documents are taken, and how often.

    ``sized`` is a stored result of :func:`document_sizes`.
    """
    spark = sized.sparkSession
    capacity = {tuple(r.sources): r.size for r in sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    taken = {p: sum(f.values()) for p, f in route_words(capacity, quotas, max_passes).items()}
    passes = [(list(p), *(divmod(taken[p], n) if n else (1, 0))) for p, n in capacity.items()]
    plan = _by_set(spark.createDataFrame(passes, _PLAN), len(capacity))

    bucket, order = _order()
    placed = sized.withColumns({"bucket": bucket, "order": order}).join(plan, "sources")
    by_bucket = Window.partitionBy("sources").orderBy("bucket")
    sums = placed.groupBy("sources", "bucket").agg(F.sum("size").alias("in_bucket"), F.first("rest").alias("rest"))
    cuts = (sums.withColumn("before", F.sum("in_bucket").over(by_bucket) - F.col("in_bucket"))
            .where("before <= rest AND rest < before + in_bucket")
            .select("sources", F.col("bucket").alias("cut_bucket"), "before"))
    in_order = Window.partitionBy("sources").orderBy("order")
    cut = (placed.join(_by_set(cuts, len(capacity)), "sources").where("bucket = cut_bucket")
           .withColumn("total", F.col("before") + F.sum("size").over(in_order))
           .groupBy("sources", "cut_bucket")
           .agg(F.max(F.when(F.col("total") <= F.col("rest"), F.col("order"))).alias("cut"),
                F.coalesce(F.max(F.when(F.col("total") <= F.col("rest"), F.col("total"))), F.first("before")).alias("total")))
    id_type = sized.schema["doc_id"].dataType.simpleString()
    plan = plan.join(cut, "sources", "left").select(
        "sources", "passes", "cut_bucket", "cut", F.coalesce(F.col("rest") - F.col("total"), F.lit(0)).alias("gap"),
        F.array().cast(f"array<{id_type}>").alias("picked"))
    schema, rows = plan.schema, {tuple(r["sources"]): r.asDict() for r in plan.collect()}
    while True:
        # The document nearest in size closes most of the gap; rarely are there more than two such rounds.
        plan = _by_set(spark.createDataFrame([tuple(r.values()) for r in rows.values()], schema), len(rows))
        fitting = (sized.where("size > 0").join(plan.where("gap > 0"), "sources")
                   .where((F.col("size") < 2 * F.col("gap")) & (_copies() == F.col("passes")))
                   .groupBy("sources").agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")), "size", "doc_id")).alias("best"))
                   .collect())
        if not fitting:
            return plan
        for found in fitting:
            row = rows[tuple(found["sources"])]
            row["gap"] -= found["best"]["size"]
            row["picked"] = [*row["picked"], found["best"]["doc_id"]]


def take_copies(docs: DataFrame, plan: DataFrame, sources: Column, has_words: Column | None = None) -> DataFrame:
    """Add ``copies``, how often the mix takes each document, to ``docs``.

    A column of that name is replaced. A document without words is taken once;
    ``has_words`` tells them apart, by default from ``text``. Documents of equal size
    are told apart by a hash of their ids, and rows with equal ids are taken equally often.
    """
    has_words = F.col("text").rlike(WORD_PATTERN) if has_words is None else has_words
    columns = [c for c in docs.columns if c != "copies"]
    rows = docs.select(F.struct(*columns).alias("doc"), "doc_id", F.array_sort(F.array_distinct(sources)).alias("sources"),
                       has_words.alias("has_words"))
    return rows.join(plan, "sources").select("doc.*", F.when(F.col("has_words"), _copies()).otherwise(1).alias("copies"))
