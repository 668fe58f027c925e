"""Prepare a text corpus for training a language model, stage by stage.

Each stage takes the documents that the stage before it kept and is stored
before the next one begins, so a failure costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.llm import encoding, jobs, line_dedup, mixing, near_duplicates, quality
from aeroflux.session import materialize, scratch_path


def _with_lengths(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are very short or mostly repeat themselves."""
    return quality.keep_good_texts(docs)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that many sources carry, but for the first of each."""
    return _with_lengths(line_dedup.remove_boilerplate(docs).select(docs.columns))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of words; a document that is taken twice becomes two rows."""
    source = F.array("source")
    sized = materialize(mixing.document_sizes(docs, source))
    _, targets = jobs.cyclic_targets(sized)
    plan = mixing.plan_mix(sized, {s: round(t) for s, t in targets.items()})
    taken = mixing.take_copies(docs, plan, source)
    return taken.select(*docs.columns, F.explode(F.expr("array_repeat(0, int(copies))")).alias("copy")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    return encoding.encode_texts(docs, jobs.piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", reject_poor_texts),
    ("line dedup", remove_boilerplate_lines),
    ("SimHash near-dedup", keep_one_near_duplicate),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
