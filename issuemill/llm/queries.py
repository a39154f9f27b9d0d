"""Predefined corpus queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The queries run the operators with fixed parameters. Tokenizer files are read from TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.llm import bpe, byte_bpe, lossless, merkle
from issuemill.llm.alignment import Alignment
from issuemill.llm.exact_dedup import TextIndex
from issuemill.llm.licenses import scan_licenses
from issuemill.llm.line_dedup import dedup_lines
from issuemill.llm.mixing import SourceMix, assign_cyclic_weights
from issuemill.llm.simhash import SimHashGroups
from issuemill.llm.token_files import write_token_files
from issuemill.llm.top_k import quantize, top_k
from issuemill.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity
from issuemill.llm.vocabulary import read_tokenizer, get_tokenizer_path
from issuemill.storage.files import join_path
from issuemill.storage.scratch import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
MANIFEST_LAYOUT = merkle.ManifestLayout(
    ("doc_id", "source", "lang", "n_chars", "text"), "doc_id", "lang"
)
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return whether `doc_id` falls in the 25% holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in `data_dir`, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token ids and return a summary of each stored document."""
    docs = read_table(spark, data_dir, "documents")
    path = scratch_folder(spark, "token-files")
    stored_docs = write_token_files(
        docs, path, read_tokenizer(BYTE_TOKENIZER), end_id=0
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by quantized inner product for each `vec_id` divisible by 20."""
    vector = quantize(F.col("embedding"), 64).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses detected in each document as a comma-separated string."""
    detected = scan_licenses(read_table(spark, data_dir, "documents"))
    return detected.withColumns(
        {"licenses": F.array_join("licenses", ","), "n_licenses": F.size("licenses")}
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and the document to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return TextIndex(docs, scratch_folder(spark, "text-index")).groups()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or within edit distance 2."""
    return dedup_lines(read_table(spark, data_dir, "documents"), max_edits=2)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = bpe.BpeCodec(read_tokenizer(WORD_TOKENIZER))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group within Hamming distance 3."""
    docs = read_table(spark, data_dir, "documents")
    return SimHashGroups(docs, shingle_words=3, max_distance=3).assignments()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = toxicity_score("text", toxicity_model(spark, data_dir))
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    return SourceMix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    ).decisions()


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and the digests of its ids and decoded bytes."""
    codec = byte_bpe.ByteCodec(byte_bpe.read_ranks(MULTILINGUAL_RANKS))
    encoded = byte_bpe.encode(
        read_table(spark, data_dir, "documents"), codec, with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report how typical the result is."""
    byte_tokenizer = lossless.load_byte_level_tokenizer(read_tokenizer(BYTE_TOKENIZER))
    piece_tokenizer = lossless.load_sentencepiece_tokenizer(
        get_tokenizer_path(PIECE_MODEL).read_bytes()
    )
    return Alignment(
        read_table(spark, data_dir, "documents"), byte_tokenizer, piece_tokenizer
    ).documents()


def audit_copy(docs: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Write a Merkle manifest of `docs` and verify each row of `copy_df` by its inclusion proof."""
    path = scratch_folder(docs.sparkSession, "manifest")
    results = merkle.write_manifest(docs, path, MANIFEST_LAYOUT).verify(copy_df)
    proof_digest = F.sha2(merkle.concat_sibling_digests(F.col("proof")), 256).alias(
        "proof_sha256"
    )
    manifest_cols = [
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        proof_digest,
    ]
    return results.select(*manifest_cols, "folded_root", "verified")
