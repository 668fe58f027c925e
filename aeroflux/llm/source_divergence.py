"""How the vocabulary of each source differs from that of the others in its language.

Counted are the words of every source. Those that enough documents of a language
hold are kept, and give each source, and the language as a whole, a smoothed share
for every kept word. Two sets of shares ``p`` and ``q`` differ in a word by
``(p - q)^2 / (p + q)``; all shares are whole numbers of billionths, so results are
exact and every run gives the same.

Pairs of sources times words make a cube. It is cut along all three axes into
cells (a block of sources, another block of sources, a block of words). A task owns
a cell, gets the slices of counts that the cell needs, and sums up the differences
of its pairs over its words; the sums of all word blocks are then added. No task
needs all words or all sources, and the counts are copied only as often as there
are blocks of sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroflux.llm.terms import term_splitter, text_bytes
from aeroflux.llm.text import text_chunks
from aeroflux.session import store

WHOLE = 1_000_000_000  # shares are billionths
MIN_DOCUMENTS = 10
# Sources and words in a block, on average. Both bound the table that a task works on.
SOURCES_IN_BLOCK = 8
TERMS_IN_BLOCK = 1024
# Words whose counts a task gathers before it passes them on.
GATHERED = 1 << 20


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``n_docs`` that hold it.

    Every task adds up its own counts first, so a term has a row for each source and task at most.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = term_splitter(digits=False)
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def gathered() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, held) in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(times), pa.string()), pa.array([source] * len(times), pa.string()),
                     pa.array(list(times), pa.binary()).cast(pa.string()), pa.array(list(times.values()), pa.int64()),
                     pa.array([held[term] for term in times], pa.int64())],
                    names=["lang", "source", "term", "n", "n_docs"])
            found.clear()

        for chunk in text_chunks(batches):
            for lang, source, text in zip(*(chunk.column(c).to_pylist() for c in ("lang", "source")), text_bytes(chunk.column("text"))):
                times, held = found[lang, source]
                terms = split(text)
                times.update(terms)
                held.update(set(terms))
            if sum(len(times) for times, _ in found.values()) > GATHERED:
                yield from gathered()
        yield from gathered()

    return docs.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(WHOLE * (count + 2) / (total + 2 * n_terms)); null if there are no terms.

    The division goes three decimals at a time, as the product would overflow for large counts.
    """
    whole = F.nullif(total + 2 * n_terms, F.lit(0))
    rest, quotient = count + 2, F.lit(0)
    for _ in range(3):
        quotient = quotient * 1000 + _div(rest * 1000, whole)
        rest = rest * 1000 % whole
    return quotient + 1


def difference(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q))"""
    return _div((p - q) * (p - q), p + q)


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Counts ``n`` of the terms that at least ``min_documents`` documents of their language hold.

    ``in_lang`` is the term's count in the whole language; ``once`` is 1 in one row of each term.
    """
    # Dealt out by language and term, the rows lie right for adding up and for both windows.
    counts = count_terms(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    term = Window.partitionBy("lang", "term")
    return counts.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("in_lang"), F.sum("n_docs").over(term).alias("held"),
        (F.min("source").over(term) == F.col("source")).cast("long").alias("once"),
    ).where(F.col("held") >= min_documents).drop("held")


def _cell(table: pa.Table) -> pa.Table:
    """Differences between the sources of two blocks, summed over the words of one block."""
    base = table.filter(pc.is_null(table.column("term")))
    words = table.filter(pc.is_valid(table.column("term")))
    names, block = base.column("source").to_pylist(), base.column("block").to_numpy()
    number = {name: k for k, name in enumerate(names)}
    unseen = base.column("p").to_numpy()  # share of a word that the source lacks
    terms = pa.concat_arrays(words.column("term").chunks or [pa.array([], pa.string())]).dictionary_encode()
    shares = np.repeat(unseen[:, None], len(terms.dictionary) + 1, axis=1)
    rows = np.array([number[s] for s in words.column("source").to_pylist()], np.int64)
    shares[rows, terms.indices.to_numpy()] = words.column("p").to_numpy()
    # The last column stands for all words of the block that none of these sources has.
    times = np.ones(shares.shape[1], np.int64)
    times[-1] = base.column("n_terms")[0].as_py() - len(terms.dictionary)
    a, b = table.column("a")[0].as_py(), table.column("b")[0].as_py()
    left, right, values = [], [], []
    for k in np.flatnonzero(block == a):
        others = np.flatnonzero(block == b)
        others = others[others > k] if a == b else others
        p, q = shares[k], shares[others]
        left += [names[k]] * len(others)
        right += [names[o] for o in others]
        values.append(((p - q) ** 2 // (p + q)) @ times)
    return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(left), pa.string()), "source": pa.array(left, pa.string()),
                     "item": pa.array(right, pa.string()), "value": pa.array(np.concatenate([np.zeros(0, np.int64), *values]))})


def _pairs(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` of all pairs of sources, in both directions."""
    word_block = F.pmod(F.xxhash64("term"), F.col("word_blocks"))
    in_block = kept.join(sources.select("lang", "word_blocks").distinct(), "lang").groupBy("lang", word_block.alias("word_block")).agg(
        F.sum("once").alias("n_terms"))
    # Every cell needs the sources' shares for words that they lack, too.
    lacking = sources.withColumn("word_block", F.explode(F.expr("sequence(0L, word_blocks - 1)"))).join(
        in_block, ["lang", "word_block"], "left").select(
        "lang", "source", "block", "blocks", "word_block", F.lit(None).cast("string").alias("term"),
        F.coalesce("unseen", F.lit(1)).alias("p"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"))
    having = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "block", "blocks", word_block.alias("word_block"), "term",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), F.lit(0).cast("long").alias("n_terms"))
    cells = lacking.union(having).select("*", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other")).select(
        "lang", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "word_block",
        "source", "block", "term", "p", "n_terms")
    parts = cells.groupBy("lang", "a", "b", "word_block").applyInArrow(_cell, "lang string, source string, item string, value long")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return sums.select("lang", F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))), "value")


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = 10) -> DataFrame:
    """How far apart the sources of each language are, and the words that mark each source.

    ``docs`` has ``lang``, ``source`` and ``text``; null columns count as ''. The result
    has ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language as ``item``, the most different first.
    * part ``term``: the ``top_terms`` words that the source uses more than its language does.

    Ranks are unique; equal values are ranked by item. Sources without any kept
    word are compared like all others; a language without any has differences of 0.
    Repeated rows count one by one.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = store(kept_terms(docs, min_documents), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("once").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("lang")) / SOURCES_IN_BLOCK)
    sources = store(sources.select(
        "*", share(F.lit(0), F.col("total"), F.col("terms")).alias("unseen"), blocks.alias("blocks"),
        F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS_IN_BLOCK)).alias("word_blocks"),
    ).withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks"))), "sources")

    p, q = (share(F.col(n), F.col(total), F.col("terms")) for n, total in (("n", "total"), ("in_lang", "lang_total")))
    marking = kept.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where(
        "p > q").select("lang", "source", "item", difference(F.col("p"), F.col("q")).alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
              for part, rows in (("pair", _pairs(kept, sources)), ("term", marking))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))
