"""A training corpus from raw documents: each stage applies one operator to all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from analogcast.llm.byte_bpe import encode_texts
from analogcast.llm.decontamination import benchmark_overlap
from analogcast.llm.language_id import identify_language, train_language_model
from analogcast.llm.queries import is_contaminated, tokenizer_ranks
from analogcast.llm.secrets import fit_randomness_cut, redacted, with_secrets
from analogcast.llm.simhash import near_duplicate_groups, with_fingerprint
from analogcast.session import checkpoint_dir, materialize
from analogcast.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside all other columns in one, whose names then can't clash with those that an operator adds."""
    return docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("_kept"), "text")


def _together(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, the text as found and others as ``changed``."""
    return found.select(*[F.col("text") if c == "text" else changed.get(c, F.col(f"_kept.`{c}`")).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter and those unlike the text of every labelled language."""
    return _together(identify_language(_apart(docs), train_language_model(docs)).where("NOT rejected"), docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: that of the smallest id, or any if no row of it has an id.

    Ids may repeat or be null, so rows are told apart by a number that is stored with them.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    # Null ids come last in the order of these.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = near_duplicate_groups(with_fingerprint(rows.select(place.alias("place"), "text")), id="place")
    return rows.join(groups.where("place._row = component_id._row").select("place._row"), "_row", "left_semi").select(*docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in benchmark items."""
    return _together(benchmark_overlap(_apart(docs), read_table(spark, sf_dir, "benchmark")).where(~is_contaminated()), docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mark in place of each secret; ``n_chars`` follows the text."""
    found = with_secrets(_apart(docs), fit_randomness_cut(docs)).withColumn("text", redacted("text", "secrets"))
    return _together(found, docs, n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, after a check that they decode to its text."""
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_ranks(spark))
    exact = F.assert_true(F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"), "token ids do not decode to the text")
    ids = F.when(exact.isNull(), F.when(F.col("ids") == "", F.array().cast("array<int>")).otherwise(F.split("ids", ",").cast("array<int>")))
    return encoded.select("doc_id", "lang", "source", "n_tokens", ids.alias("ids"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("benchmark", without_benchmark_text),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written to the checkpoint folder and read again."""
    import uuid

    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
