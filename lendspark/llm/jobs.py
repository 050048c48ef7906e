"""Jobs that apply the corpus operators to the tables of a data folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    language_id,
    manifest,
    secret_scan,
    sentencepieces,
    sharding,
    simhash,
    token_files,
    toxicity,
    warc,
)
from lendspark.llm import line_dedup as line_dedup_operator
from lendspark.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of 40 shards of nearly equal bytes; equal texts lie together."""
    return sharding.shard_documents(_read(spark, root, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    found = secret_scan.scan_secrets(_read(spark, root, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans"
    )


def _sha256(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def _remainder(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with models of two thirds of the documents."""
    docs = _read(spark, root, "documents")
    found = language_id.identify_language(docs, _remainder(3) != 1)
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that three or more documents share, and report what is left of each document."""
    kept = line_dedup_operator.drop_repeated_lines(_read(spark, root, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"), _sha256("text").alias("kept_sha256")
    )


def vocabulary() -> str:
    """Path of the SentencePiece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece vocabulary, decode it again, and give digests of both."""
    model_file = model_file or vocabulary()
    encoded = sentencepieces.encode_texts(_read(spark, root, "documents"), model_file)
    return sentencepieces.decode_tokens(encoded, model_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word runs differ in at most three bits."""
    found = simhash.simhash_groups(_read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all embeddings whose cosine is 0.95 or more."""
    return embedding_dedup.link_embeddings(_read(spark, root, "embeddings"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """List for every document the benchmark items whose passages it holds."""
    return decontamination.find_benchmark_passages(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as compressed WARC archives and report what is read back from them."""
    path = warc.archive_path(spark)
    warc.write_archives(_read(spark, root, "pages"), path)
    page = F.regexp_extract("record_id", r"<urn:page:(-?\d+)>", 1).cast("long")
    original = F.regexp_extract("refers_to", r"<urn:page:(-?\d+)>", 1).cast("long")
    return warc.read_archives(spark, path).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", original.alias("refers_to")
    )


def toxicity_scorer(spark: SparkSession, root: str) -> Callable[[Column], Column]:
    """A column function that scores texts with what the labels of three quarters of the documents in ``root`` teach."""
    return toxicity.toxicity_scorer(_read(spark, root, "documents"), _read(spark, root, "labels").where(_remainder(4) != 2))


def toxicity_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Score every document's toxicity; the labels of a quarter of the documents are held out."""
    score = toxicity_scorer(spark, root)
    scored = _read(spark, root, "documents").select("doc_id", score(F.col("text")).alias("score"))
    return scored.select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def manifest_proofs(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Hash all documents into one root, and check with the proofs a copy that differs in the fields ``received``."""
    proved = manifest.build_manifest(docs, received)
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(manifest.proof_hashes(F.col("steps")), ""), 256).alias("proof_sha256"),
        manifest.folded_root(F.col("received_leaf"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(_read(spark, root, "documents"))


def written_tokens(spark: SparkSession, root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents as compressed files, and report what is read back from them."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = token_files.token_file_path(spark)
    token_files.write_token_files(_read(spark, root, "documents"), path, vocabulary_file, end_id=2)
    return token_files.read_token_files(spark, path)
