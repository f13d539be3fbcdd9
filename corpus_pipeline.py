"""Pipeline that turns raw documents into the token ids of a training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. All stages except the last preserve the ``documents`` schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from scoreframe.llm import queries
from scoreframe.llm.piece_codec import encode_texts
from scoreframe.llm.scratch import stored
from scoreframe.llm.simhash import drop_near_duplicates
from scoreframe.llm.substring_dedup import remove_repeated_windows
from scoreframe.llm.text import column
from scoreframe.runtime import start_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``. Null and empty texts are kept."""
    return queries.train_toxicity(
        docs, queries.read_table(spark, sf_dir, "labels")
    ).keep_clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents whose words are all removed.

    Documents with no duplicate passages are unchanged, except that null text becomes an empty string.
    """
    passthrough_cols = struct(*map(column, docs.drop("text").columns)).alias("others")
    deduped_df = remove_repeated_windows(
        docs.select("doc_id", "text", passthrough_cols), queries.WINDOW_WORDS
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        "others.*", col("kept_text").alias("text")
    )
    return _recompute_n_chars(filtered_df.select(*map(column, docs.columns)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture: one row per document per epoch that uses it, truncated to the sampled words."""
    return _recompute_n_chars(queries.plan_mix(docs).documents())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into SentencePiece ids, verified by a round trip and against the reference library."""
    return encode_texts(docs, queries.load_piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(start_session(), arguments.corpus_dir).write.parquet(arguments.output_dir)
