"""Corpus jobs: each applies one text operator to the whole ``documents`` table.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame;
``data_dir`` holds one ``<table>.parquet`` per input table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflux.llm import (
    encoding,
    fingerprints,
    line_dedup,
    mixing,
    near_duplicates,
    phrase_dedup,
    quality,
    ranked_search,
    source_divergence,
    suffix_dedup,
    token_counts,
    token_files,
    toxicity,
)
from aeroflux.llm.pieces import PieceModel
from aeroflux.session import bounded_broadcast, materialize, scratch_path

MODEL_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2  # put after every document in token files


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def piece_model(folder: str | None = None) -> PieceModel:
    """The SentencePiece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return PieceModel(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, symbols, repeated lines and repeated passages of every document, and whether it is kept."""
    return quality.quality_measures(documents(spark, data_dir))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sites carry."""
    cleaned = line_dedup.remove_boilerplate(documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    model = piece_model()
    decoded = encoding.encode_texts(documents(spark, data_dir).select("doc_id", "text"), model, decoded="decoded")
    same = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", same.alias("round_trip"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-tokens and tokens of every document under the SentencePiece vocabulary."""
    return token_counts.count_tokens(documents(spark, data_dir), piece_model())


def cyclic_targets(sized: DataFrame) -> tuple[dict[str | None, int], dict[str | None, float]]:
    """Sizes and target words of all sources; in name order, null last, they weigh 1, 2, 3, 1, ...

    One row per source comes to the driver.
    """
    rows = sized.select(F.explode("sources").alias("source"), "size").groupBy("source").agg(F.sum("size").alias("size")).collect()
    sizes = {r["source"]: r["size"] for r in sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))}
    return sizes, mixing.weighted_targets(sizes, {s: 1 + k % 3 for k, s in enumerate(sizes)})


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    sized = materialize(mixing.document_sizes(documents(spark, data_dir), F.array("source")))
    sizes, targets = cyclic_targets(sized)
    plan = mixing.plan_mix(sized, {s: round(t) for s, t in targets.items()})
    facts = spark.createDataFrame([([s], sizes[s], targets[s]) for s in sizes], "sources array<string>, source_size long, target double")
    return (mixing.take_copies(sized, plan, F.col("sources"), F.col("size") > 0).join(bounded_broadcast(facts), "sources")
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates that it is in."""
    return near_duplicates.near_duplicate_groups(documents(spark, data_dir))


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.compare_with_next(documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, told by their ids, is never learnt from."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    tagger = toxicity.learn_toxicity(docs, labels.where(~held_out))
    return toxicity.score_texts(docs, tagger).select("doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_spans")


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without strings of 100 bytes that occurred earlier: sizes and a digest of the rest."""
    cleaned = suffix_dedup.remove_repeated_strings(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def recurring_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 50 words from earlier documents: sizes and a digest of the rest."""
    cleaned = phrase_dedup.remove_recurring_passages(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def best_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked or related texts."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return ranked_search.best_documents(documents(spark, data_dir), items)


def token_file_digests(spark: SparkSession, data_dir: str, folder: str | None = None, output: str | None = None) -> DataFrame:
    """Write all documents as token files and tell from them where each document is, with a checksum of its ids.

    ``folder`` has the tokenizer file, by default the one that TOKENIZER_DIR names.
    """
    path = output or scratch_path(spark, "token-files")
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        token_files.write_token_files(documents(spark, data_dir), path, file.read(), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / token_files.ID_BYTES).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the words of each source differ from other sources, and the words that mark it."""
    return source_divergence.audit_sources(documents(spark, data_dir))
