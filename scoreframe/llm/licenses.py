"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

This is the FASTA algorithm (Pearson and Lipman, 1988) applied to words. Document n-grams are hashed and
joined to the template n-grams. Each hit votes for a diagonal: its position in the document minus its position
in the template. An exact copy puts all votes on one diagonal, while an inserted or deleted word shifts later
votes to a neighbouring one, so neighbouring diagonals are merged into a band. Each band's span is then verified
against the template by word-level edit distance. Hits carry their context words to avoid shuffling full texts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    lag,
    posexplode_outer,
    struct,
    translate,
    xxhash64,
)

from scoreframe.llm.license_templates import TEMPLATES, LicenseTemplate
from scoreframe.llm.text import column, sanitize_text, split_words
from scoreframe.operators.shaping import create_local_df, with_column_evaluated_once

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""For license matching, a word is a run of digits, lower-case letters and non-ASCII characters."""

MAX_TEMPLATE_CHARACTERS = 2_000_000
"""Maximum total length of the templates, which are broadcast. Exceeding it raises an error."""

# Encode each distinct template word as one private-use character to compute word-level edit distance.
_PRIVATE_USE_START = 0xF0000


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 6,
    min_similarity: float = 0.75,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``key``, ``n_words`` and license ``matches``, with matches sorted by position.

    A match holds its zero-based ``first_word``, ``n_words``, ``template`` index, ``label`` and ``similarity``,
    defined as 1 - edit distance / max(span length, template length). Exact templates require a similarity of 1
    and report every occurrence, including overlapping ones. Other templates require at least ``min_similarity``.
    Diagonals up to ``max_drift`` apart are treated as neighbours.

    Only ASCII letters are lower-cased, and null text is treated as empty. Rows are deduplicated by id and text;
    ids may otherwise be null or non-unique. Other columns are ignored.
    """
    template_words = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if ngram_size < 1 or not template_words or not all(template_words):
        raise ValueError(
            "A scan needs grams of at least one word, and templates that all have words."
        )
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates may hold at most {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    templates_df = _build_template_table(
        documents.sparkSession, templates, template_words, max_drift, min_similarity
    )
    lengths = sorted({min(ngram_size, len(words)) for words in template_words})

    lowercase_text = translate(
        col("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    texts = documents.select(column(key).alias("id"), sanitize_text(text).alias("text"))
    texts = with_column_evaluated_once(
        texts, "document", struct("id", xxhash64("text").alias("digest"))
    )
    tokenized = texts.select(
        "document", split_words(lowercase_text, WORD_PATTERN).alias("words")
    )

    template_ngrams = _explode_ngrams(templates_df, lengths).filter(
        f"length = least({ngram_size}, size(words)) AND hash IS NOT NULL"
    )
    ngram_index = broadcast(
        template_ngrams.selectExpr("hash", "template", "place AS at")
    )
    hits = _explode_ngrams(tokenized, lengths).join(ngram_index, "hash", "left")
    context_words = f"slice(words, place + 1, {2 * ngram_size + max_drift})"
    # Keep each document's first n-gram even without a hit, so documents with no matches are reported in the same pass.
    votes = hits.filter("template IS NOT NULL OR coalesce(place, 0) = 0").selectExpr(
        "document",
        "CAST(size(words) AS LONG) AS n_words",
        "template",
        "place - at AS diagonal",
        f"IF(template IS NULL, NULL, struct(place, at, {context_words} AS seen)) AS hit",
    )
    verified = _verify_candidates(_merge_diagonals(votes, templates_df), templates_df)
    matches = verified.groupBy("document", "n_words").agg(
        array_sort(collect_list("match")).alias("matches")
    )
    return matches.select(col("document.id").alias(key), "n_words", "matches")


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    template_words: list[list[str]],
    max_drift: int,
    min_similarity: float,
) -> DataFrame:
    records = []
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        word_to_char = {
            word: chr(_PRIVATE_USE_START + i)
            for i, word in enumerate(dict.fromkeys(words))
        }
        # Cap the drift so back-to-back copies, whose diagonals are one template length apart, are not merged.
        thresholds = (
            (0, 1.0)
            if template.exact
            else (min(max_drift, len(words) // 3), min_similarity)
        )
        records.append(
            (
                template_id,
                template.label,
                words,
                word_to_char,
                "".join(map(word_to_char.get, words)),
                *thresholds,
            )
        )
    ddl = "template int, label string, words array<string>, letters map<string, string>, spelling string"
    return create_local_df(spark, records, f"{ddl}, drift int, needed double")


def _explode_ngrams(df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one n-gram per ``place`` and ``length``. ``hash`` is null if it runs past the end."""
    ngram_exprs = []
    for length in lengths:
        word_exprs = ", ".join(
            f"get(words, place + {offset})" for offset in range(length)
        )
        ngram_exprs.append(
            f"{length}, IF(place + {length} <= size(words), xxhash64({length}, {word_exprs}), NULL)"
        )
    exploded = df.select("*", posexplode_outer("words").alias("place", "word"))
    return exploded.selectExpr(
        "*", f"stack({len(lengths)}, {', '.join(ngram_exprs)}) AS (length, hash)"
    )


def _merge_diagonals(votes: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Group ``hits`` by diagonal, then merge neighbouring diagonals into bands."""
    group_keys = ["document", "n_words", "template"]
    votes = votes.distinct().repartition("document")
    diagonals = votes.groupBy(*group_keys, "diagonal").agg(
        collect_list("hit").alias("hits")
    )
    diagonals = diagonals.join(
        broadcast(templates_df.select("template", "drift")), "template", "left"
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    with_gaps = diagonals.withColumn(
        "apart", col("diagonal") - lag("diagonal").over(window) > col("drift")
    )
    with_bands = with_gaps.withColumn("band", count_if("apart").over(window))
    return with_bands.groupBy(*group_keys, "band").agg(
        array_sort(flatten(collect_list("hits"))).alias("hits")
    )


def _verify_candidates(bands: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Add a ``match`` to each band, or null if its span is below the template's similarity threshold.

    The span is rebuilt from the hits' context words. Each hit contributes the words up to the next hit, and the
    last hit those up to the end of the template. Words beyond a hit's context window count as mismatches.
    """
    segment_length = "coalesce(get(hits, i + 1).place - hit.place, least(size(hit.seen), size(words) - hit.at))"
    encoded_context = (
        "array_join(transform(hit.seen, word -> coalesce(letters[word], '?')), '')"
    )
    span = f"array_join(transform(hits, (hit, i) -> rpad({encoded_context}, {segment_length}, '?')), '')"
    spans = bands.join(broadcast(templates_df), "template", "left").withColumn(
        "span", expr(span)
    )
    max_length, min_length = (
        f"{func}(length(span), length(spelling))" for func in ("greatest", "least")
    )
    similarity = f"IF({min_length} >= needed * {max_length}, 1 - levenshtein(span, spelling) / {max_length}, 0D)"
    fields = "CAST(hits[0].place AS LONG) AS first_word, length(span) AS n_words, template, label, similarity"
    match = expr(f"IF(similarity >= needed, struct({fields}), NULL)")
    return spans.withColumn("similarity", expr(similarity)).withColumn("match", match)
