"""Predefined reports over a directory of ``documents``, ``labels`` and ``embeddings`` Parquet tables.

Each report applies one operator, with its production settings, to a full table.
"""

from __future__ import annotations

import os
from itertools import cycle, islice
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
)

from scoreframe.llm import toxicity
from scoreframe.llm.block_search import BlockIndex, quantize_vector
from scoreframe.llm.hidden_markov import fit_and_score
from scoreframe.llm.license_templates import FAMILY_NAME_TEMPLATES, TEMPLATES
from scoreframe.llm.licenses import find_licenses
from scoreframe.llm.mixing import MixPlan, MixSettings
from scoreframe.llm.piece_codec import encode_texts
from scoreframe.llm.piece_model import PieceModel
from scoreframe.llm.projection_forest import find_near_duplicate_vectors
from scoreframe.llm.simhash import find_near_duplicate_groups
from scoreframe.llm.substring_dedup import remove_repeated_windows
from scoreframe.llm.suffix_dedup import remove_repeated_bytes
from scoreframe.llm.text import split_words

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
WINDOW_WORDS = 13
WINDOW_BYTES = 50
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(volume=1.5, max_epochs=2)
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Brute-force DuckDB reference queries for two of the reports. The tests check the reports against them.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.weights, other.weights)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id % 50 = 0 AND other.vec_id != asked.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
),
starts AS (SELECT *, len(run) = 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM starts)
SELECT
    doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit the toxicity model, holding out a third of the labels for evaluation."""
    return toxicity.ToxicityModel.fit(documents, labels.filter(~_is_held_out(1, of=3)))


def plan_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus in at most two epochs, weighting sources 5, 2, 1, 5, ... in name order."""
    return MixPlan.plan(
        documents,
        lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources))),
        MIX_SETTINGS,
    )


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the production SentencePiece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return PieceModel.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model and a unigram baseline, both trained on 6/7 of the corpus."""
    _, scores_df = fit_and_score(
        read_table(spark, data_dir, "documents"), ~_is_held_out(2, of=7)
    )
    return scores_df.selectExpr(
        "doc_id", "NOT training AS held_out", "* EXCEPT (doc_id, training)"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and extract its offending sentences."""
    documents = read_table(spark, data_dir, "documents")
    scores_df = train_toxicity(documents, read_table(spark, data_dir, "labels")).score(
        documents
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id",
        _is_held_out(1, of=3).alias("held_out"),
        "score",
        predicted,
        "n_sentences",
        "offending",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product, excluding itself, for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize_vector("embedding", 256)
    )
    return BlockIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix uses from each document."""
    return plan_mix(read_table(spark, data_dir, "documents")).usage()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a common license family (base matches), and all licenses detected."""
    family_ids = [TEMPLATES.index(template) for template in FAMILY_NAME_TEMPLATES]
    matches_df = find_licenses(read_table(spark, data_dir, "documents"))
    return matches_df.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(family_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS LONG) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts and a checksum after removing 50-byte substrings seen in earlier documents."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), WINDOW_BYTES
    )
    summary_exprs = [
        "CAST(size(removed) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    ]
    return deduped_df.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts and a checksum after removing 13-word windows seen in earlier documents."""
    deduped_df = remove_repeated_windows(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), WINDOW_WORDS
    )
    digest = sha2(array_join(split_words(col("kept_text")), " "), 256).alias(
        "kept_sha256"
    )
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and verify the token ids against the SentencePiece library."""
    return encode_texts(
        read_table(spark, data_dir, "documents"), load_piece_model(tokenizer_dir)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors linked by a cosine similarity of at least 0.9, and mark each group's smallest id as kept."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def _is_held_out(fold: int, of: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(False))
