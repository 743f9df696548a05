"""Queries that apply each operator to a full corpus table, stored as ``<table>.parquet`` in the corpus folder."""

import hashlib
import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave import session
from callweave.llm import (
    alignment,
    bpe,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality_model,
    quality_rules,
    toxicity,
    url_filter,
    vector_codes,
    warc,
)
from callweave.llm.encoders import ByteLevelEncoder, SentencePieceEncoder
from callweave.llm.frames import join_results
from callweave.sources import folders

RANK_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# Pages have no capture timestamp, so use the time the tables were exported.
CAPTURED_AT = "2024-04-10T15:00:00Z"

_MIN_BYTES_PER_TASK = 512 * 1024
_BYTES_PER_SPLIT = 4 * 1024 * 1024


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return session.configure(spark).read.parquet(f"{source}/{name}.parquet")


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few splits for all cores, as per-text work is expensive."""
    documents = read_table(spark, source, "documents")
    size_bytes = folders.estimate_source_bytes(documents)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        documents.repartition(num_partitions, "doc_id")
        if num_partitions > 1 and size_bytes < num_cores * _BYTES_PER_SPLIT
        else documents
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def load_default_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary from its rank file."""
    return bpe.Vocabulary.from_file(get_tokenizer_path(RANK_FILE, folder))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return line_dedup.deduplicate_lines(
        read_documents(spark, source).select("doc_id", "text")
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents by two-word shingles and flag the one to keep in each group."""
    similarity = near_dedup.DocumentSimilarity(shingle_words=2)
    grouped_df = near_dedup.group_near_duplicates(
        read_documents(spark, source), similarity
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    verdicts_df = quality_rules.apply_quality_rules(read_documents(spark, source))
    return verdicts_df.select(
        "doc_id", *quality_rules.STATISTIC_COLUMNS, "base_failed", "kept", "distance"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to the unwanted-content patterns."""
    rules = url_filter.build_rule_table(
        spark, SITE_RULES, dict.fromkeys(url_filter.UNWANTED_PATTERNS, "block")
    )
    verdicts_df = url_filter.classify_urls(read_table(spark, source, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with its position in a mixture whose source weights are capped at twice the mean."""
    documents = read_table(spark, source, "documents")
    return mixing.mix_sources(documents, mixing.compute_capped_weights(documents))


def token_round_trips(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and decoded bytes."""
    vocabulary = load_default_vocabulary(tokenizer_folder)
    return bpe.tokenize(read_documents(spark, source), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _read_training_labels(
    spark: SparkSession, source: str, label_column: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, source, "labels")
        .where(~held_out)
        .select("doc_id", F.col(label_column).alias("label"))
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a toxicity model and score every document. A quarter of the labels are held out for evaluation."""
    documents = read_documents(spark, source)
    held_out = _in_fold(2, 4)
    model = toxicity.train_toxicity_model(
        documents, _read_training_labels(spark, source, "toxic", held_out)
    )
    return _select_predictions(toxicity.score_toxicity(documents, model), held_out, 0.3)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a quality model and score every document. A third of the labels are held out for evaluation."""
    documents = read_documents(spark, source)
    held_out = _in_fold(1, 3)
    model = quality_model.train_quality_model(
        documents, _read_training_labels(spark, source, "quality", held_out)
    )
    return _select_predictions(
        quality_model.score_quality(documents, model), held_out, 0.5
    )


def archive_round_trips(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to a new folder, under ``target`` if given, and summarize the records read back."""
    folder = (
        f"{target or folders.create_scratch_folder(spark)}/crawl-{uuid.uuid4().hex}"
    )
    warc.write_records(
        warc.build_page_records(read_table(spark, source, "pages"), CAPTURED_AT), folder
    )
    pages = warc.read_archived_pages(
        spark,
        folder,
        payload_bytes=F.octet_length("payload").cast("bigint"),
        payload_digest=F.sha2("payload", 256),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each embedding whose ID is divisible by 50."""
    embeddings = read_table(spark, source, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings.where("vec_id % 50 = 0"), embeddings, k=5
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token ID checksum."""
    encoder = ByteLevelEncoder(get_tokenizer_path(BYTE_LEVEL_FILE, tokenizer_folder))
    chunks_df = packing.pack_documents(read_table(spark, source, "documents"), encoder)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's eight-byte code and quantization error, its label's total error and a codebook digest."""
    embeddings = read_table(spark, source, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    quantized_df, codebooks = vector_codes.quantize_vectors(embeddings)
    label_errors_df = quantized_df.groupBy("label").agg(
        F.try_sum("error").alias("label_error")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return join_results(
        quantized_df, folders.materialize(label_errors_df), label=F.col("label")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def tokenizer_alignments(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Score the alignment of each document's byte-level and SentencePiece tokens, with a digest of the groups."""
    return alignment.alignment_scores(
        read_documents(spark, source),
        ByteLevelEncoder(
            get_tokenizer_path(BYTE_LEVEL_FILE, tokenizer_folder), plain_specials=True
        ),
        SentencePieceEncoder(get_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_folder)),
        groups_sha256=F.when(F.col("groups") == "", "").otherwise(
            F.sha2("groups", 256)
        ),
    )
