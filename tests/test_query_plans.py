"""Tests that physical query plans have the structure needed to scale to large data."""

import re

import pytest

from scoreframe.plans.serving import score_requests
from scoreframe.plans.training import TrainingSet
from scoreframe.queries import history, metrics, quality, sampling, uploads
from scoreframe.runtime import session_settings
from scoreframe.sources.inputs import Inputs
from scoreframe.sources.schemas import SCORING_REQUESTS
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small_enough_to_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize(
    "job",
    [
        history.bureau_features,
        history.payments_with_applicant_count,
        metrics.roc_curve,
        metrics.segment_metrics,
        quality.column_medians,
        sampling.stratified_folds,
        uploads.upload_validation_report,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_single_partition_cross_join_broadcast_or_python_udf(
    spark, lender_dir, job
):
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|Python",
        get_physical_plan(job(spark, lender_dir)),
    )


def test_aggregation_shuffles_once_after_partial_aggregate(spark, lender_dir):
    plan = get_physical_plan(history.previous_application_features(spark, lender_dir))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )


def test_training_set_shuffles_each_table_once_per_key_and_prunes_free_text(
    spark, lender_dir
):
    plan = get_physical_plan(TrainingSet.build(Inputs(spark, lender_dir)).rows)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert sorted(shuffle_keys) == ["sk_id_bureau"] * 2 + ["sk_id_curr"] * 6
    assert "creditor_note" not in plan


def test_metrics_read_only_label_and_score_columns(spark, lender_dir):
    schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*?)>",
            get_physical_plan(metrics.roc_auc(spark, lender_dir)),
        )
    )
    assert schemas == {
        "target:int,ext_risk_1:double,ext_risk_2:double,ext_risk_3:double"
    }


def test_preview_pushes_filters_down_to_both_scans(spark, lender_dir):
    plan = get_physical_plan(history.summary_preview(spark, lender_dir))
    assert len(re.findall(r"PushedFilters: \[.*In\(sk_id_curr", plan)) == 2
