"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last preserve the input schema. Stages process full texts of any length, treat null text
as empty, break ties by `doc_id`, and pass extra columns through regardless of their names.
Duplicate rows are removed by the second stage, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuemill.llm import bpe
from issuemill.llm.exact_dedup import TextIndex
from issuemill.llm.frames import stored
from issuemill.llm.mixing import SourceMix, assign_cyclic_weights
from issuemill.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    WORD_TOKENIZER,
    read_table,
    toxicity_model,
)
from issuemill.llm.simhash import SimHashGroups
from issuemill.llm.toxicity import toxicity_score
from issuemill.llm.vocabulary import read_tokenizer
from issuemill.storage.scratch import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`."""
    return docs.filter(
        toxicity_score("text", toxicity_model(spark, sf_dir)) < TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return TextIndex(docs, scratch_folder(spark, "text-index")).kept_rows()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return SimHashGroups(docs, shingle_words=3, max_distance=3).kept_rows()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their id."""
    return SourceMix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    ).rows()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning `doc_id`, `n_tokens`, packed `ids` and `decoded` text."""
    return bpe.round_trip(docs, bpe.BpeCodec(read_tokenizer(WORD_TOKENIZER)))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
