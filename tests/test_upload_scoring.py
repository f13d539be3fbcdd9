"""Upload ingestion runs concurrently with model training, and the scores match a sequential run."""

from threading import Barrier

from scoreframe.queries import uploads
from tests.support import FAST_PROTOCOL, assert_same_rows


def test_ingestion_runs_concurrently_with_training(
    spark, lender_dir, output, monkeypatch
):
    start_barrier = Barrier(2, timeout=30)

    def with_start_barrier(func):
        def wrapper(*args):
            start_barrier.wait()
            return func(*args)

        return wrapper

    with monkeypatch.context() as patched:
        for name in ("train_scoring_model", "upload_ingest"):
            patched.setattr(uploads, name, with_start_barrier(getattr(uploads, name)))
        scores_df = uploads.upload_scoring(
            spark, lender_dir, output.path, FAST_PROTOCOL
        )
    expected_df = uploads.score_uploads_from_saved_model(
        spark, lender_dir, output.path, (output / "afterwards").path
    )
    assert_same_rows(scores_df, expected_df)
    assert not scores_df.isEmpty()
