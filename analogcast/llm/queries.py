"""Corpus jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .byte_bpe import encode_texts, read_ranks, with_token_digests
from .decontamination import benchmark_overlap
from .embeddings import near_duplicate_vectors
from .language_id import held_out, identify_language, train_language_model
from .packing import document_pieces, pack_best_fit, with_token_ids
from .secrets import fit_randomness_cut, with_secrets
from .sharding import contiguous_shards
from .simhash import near_duplicate_groups, with_fingerprint
from .substrings import remove_repeated_passages
from .toxicity import score_toxicity, train_toxicity_model
from .whitening import fit_whitening, identity_error, with_whitened

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Ranks of the vocabulary for packed sequences, the id after each document there, and their length.
PACKED_RANK_FILE = "byte_bpe_50k.tiktoken"
PACKED_END_ID = 2
PACKED_TOKENS = 1024


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out("doc_id", 4, 2))
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates that it is in."""
    prints = with_fingerprint(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "fingerprint")
    groups = near_duplicate_groups(prints)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), is_contaminated().alias("contaminated"))


def is_contaminated() -> F.Column:
    """A twentieth of the words or more lie in benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four of five labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0))
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys, hexadecimal digests or random tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_secrets(docs, fit_randomness_cut(docs))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def tokenizer_ranks(spark: SparkSession, file: str = RANK_FILE) -> dict[bytes, int]:
    """The ranks in a file of the folder that the environment variable TOKENIZER_DIR names."""
    return read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], file))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_digests(encode_texts(docs, tokenizer_ranks(spark))).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.93 or more and the same label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen contiguous shards of all documents, near equal in bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = contiguous_shards(docs, 16, "size", ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 20 words or more that repeat earlier text."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens: where each piece of a document stands."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = document_pieces(with_token_ids(docs, tokenizer_ranks(spark, PACKED_RANK_FILE), PACKED_END_ID), PACKED_TOKENS)
    return pack_best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), PACKED_TOKENS)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the eight largest principal components of all vectors, each scaled to unit variance.

    Entries are counted in steps of 1/1024. A row per vector and component. ``deviation`` is null where a long can't
    hold it. Without variance there are no components, and so no rows.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    columns = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    model = fit_whitening(vectors)
    if model is None or not model.roots:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    stored = materialize(with_whitened(vectors, model).select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), "whitened"))
    each = stored.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, model.explained))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened", explained[F.col("at")].alias("explained"), F.lit(identity_error(stored, len(model.roots))).alias("identity_error")
    ).select(*columns)
