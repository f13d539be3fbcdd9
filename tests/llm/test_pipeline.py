"""End-to-end tests that each corpus pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from scoreframe.llm import queries
from scoreframe.llm.piece_codec import decode_ids
from scoreframe.llm.scratch import stored
from tests.llm.corpora import find_duplicate_positions, words
from tests.support import to_tuples


def test_stage_outputs_on_sample_corpus(spark, corpus_dir):
    stage_dfs = [queries.read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert all(df.filter("n_chars != length(text)").isEmpty() for df in stage_dfs[3:-1])
    raw, clean, deduplicated, trimmed, mixed = (
        to_tuples(df.select("doc_id", "text")) for df in stage_dfs[:-1]
    )

    toxicity_labels = dict(
        to_tuples(
            queries.read_table(spark, corpus_dir, "labels").select("doc_id", "toxic")
        )
    )
    raw_counts, clean_counts = (
        Counter(toxicity_labels.get(doc_id) for doc_id, _ in rows)
        for rows in (raw, clean)
    )
    assert set(deduplicated) < set(clean) < set(raw)
    assert (
        clean_counts[0] > 0.98 * raw_counts[0]
        and clean_counts[1] < 0.25 * raw_counts[1]
    )
    assert len({text for _, text in deduplicated}) == len(deduplicated)

    sequences = [(doc_id, tuple(words(text))) for doc_id, text in deduplicated]
    expected_words = {
        doc_id: [
            word for pos, word in enumerate(tokens) if pos not in duplicate_positions
        ]
        for (doc_id, tokens), duplicate_positions in zip(
            sequences, find_duplicate_positions(sequences, 13)
        )
    }
    assert {doc_id: words(text) for doc_id, text in trimmed} == {
        doc_id: tokens for doc_id, tokens in expected_words.items() if tokens
    }

    assert sum(len(words(text)) for _, text in mixed) == pytest.approx(
        1.5 * sum(map(len, expected_words.values())), abs=10
    )
    assert max(Counter(doc_id for doc_id, _ in mixed).values()) == 2
    assert Counter(
        to_tuples(decode_ids(stage_dfs[-1], queries.load_piece_model()))
    ) == Counter(mixed)


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_handles_edge_cases_and_empty_input(
    spark, odd_documents, tmp_path, empty
):
    odd_documents.filter(f"NOT {empty}").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 0), (4, None), (None, 1)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(encoded) != empty
    assert all(row.parity and row.round_trip and row.n_tokens for row in encoded)
