"""Remove boilerplate lines: lines that many sites carry.

The spread of a line is the number of distinct sites (``source``) it stands on.
A HyperLogLog sketch per line hash estimates it: sketches are small, merge in
any order, and are filled before the shuffle, so a line that is on every page
costs no more than a rare one. A sketch may be off by a few percent, so lines
with an estimate near the threshold get an exact distinct count.

A long line gets to many sites only by being copied. A short one such as "Yes."
also gets there by chance, the more so the more documents there are. So for a
short line only those sites count where a certain share of documents has it.

Of a boilerplate line the first occurrence in the corpus stays, so that text
which was copied as a whole to many sites isn't lost. Everything is built-in
Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroflux.session import materialize, store

MIN_SITES = 10
# Lines of fewer characters are short. They need this share of a site's documents.
SHORT_CHARS = 40
MIN_SHARE = 0.005
# Estimates within this share of the threshold are counted exactly. A sketch of
# 2**9 registers has a standard error below 5 %.
NEAR = 0.3
LOG2_REGISTERS = 9
# Parts that the occurrences of one line are dealt to while its sites are counted exactly.
PARTS = 32


def _site() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site")


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no``, ``site``, ``short`` and ``line`` (a 128-bit digest) of all lines that are not blank."""
    lines = docs.select("doc_id", _site(), F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    lines = lines.withColumn("text", F.btrim("text", F.lit(" \t\r\f\v"))).where("text != ''")
    digest = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    return lines.select("doc_id", "line_no", "site", (F.length("text") < SHORT_CHARS).alias("short"), digest.alias("line"))


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES, min_share: float = MIN_SHARE) -> DataFrame:
    """Digests of lines on at least ``min_sites`` sites, with the first place of each.

    Returns ``line`` and ``first``, a struct of ``doc_id`` and ``line_no``. Lines
    are compared without white space at their ends. All null sites count as one.
    For a short line, a site counts if at least ``min_share`` of its documents have it.
    """
    lines = _lines(docs)
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG2_REGISTERS))).alias("sites"),
        F.max("short").alias("short"), F.min(F.struct("doc_id", "line_no")).alias("first"))
    spread = materialize(spread.where(F.col("sites") >= min_sites * (1 - NEAR)))
    sure = ~F.col("short") & (F.col("sites") > min_sites * (1 + NEAR))
    # A line that is counted exactly may still be on every page of a large site.
    parted = spread.where(~sure).select("line", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    part = F.pmod(F.xxhash64("doc_id", "line_no"), F.lit(PARTS)).cast("int")
    carried = (lines.withColumn("part", part).join(parted, ["line", "part"], "left_semi")
               .select("line", "short", "site", "doc_id").distinct()
               .groupBy("line", "short", "site").agg(F.count("*").alias("having")))
    sizes = store(docs.select(_site(), "doc_id").distinct().groupBy("site").agg(F.count("*").alias("documents")), "site-sizes")
    confirmed = (carried.join(sizes, "site").where(~F.col("short") | (F.col("having") >= min_share * F.col("documents")))
                 .groupBy("line").count().where(F.col("count") >= min_sites))
    return (spread.where(sure)
            .unionByName(spread.where(~sure).join(confirmed, "line", "left_semi")).select("line", "first"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, min_share: float = MIN_SHARE) -> DataFrame:
    """Take boilerplate lines out of every text but the first that has them.

    Returns all rows and columns of ``docs`` with the shorter ``text``, and
    ``n_removed_lines``, which replaces a column of that name. Null texts stay
    null; a text may become empty. ``doc_id`` should be unique: rows that share
    one lose lines at the same places. The smallest ``doc_id`` (null first) and,
    within it, the first line is the place where a line stays.
    """
    columns = [c for c in docs.columns if c != "n_removed_lines"]
    found = boilerplate_lines(docs, min_sites, min_share)
    removed = (_lines(docs).join(found, "line")
               .where(F.struct("doc_id", "line_no") != F.col("first"))
               .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line_no").alias("removed")))
    rows = docs.select(F.struct(*columns).alias("doc"))
    joined = rows.join(removed, F.col("doc.doc_id").eqNullSafe(F.col("id")), "left")
    lines = F.split("doc.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n"))
    return joined.withColumn("lines", lines).select(
        *(text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in columns),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed_lines"))
