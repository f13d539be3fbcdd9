"""Validate scoring requests and score each one using only its payload."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
    to_json,
    when,
    zip_with,
)

from scoreframe.functions.columns import array_literal, double_array
from scoreframe.functions.payloads import (
    null_flags_extractor,
    number_extractor,
    scalar_extractor,
)
from scoreframe.functions.sql_text import quoted, sql_string_literal
from scoreframe.learning.boosting import FEATURES_COL
from scoreframe.operators.codes import UNSEEN_CODE, encode
from scoreframe.operators.shaping import (
    melt_array,
    create_local_df,
    with_column_evaluated_once,
)
from scoreframe.plans.features import FeatureContract
from scoreframe.plans.model import RiskModel
from scoreframe.plans.preparation import Preprocessor
from scoreframe.runtime import checkpoint_df
from scoreframe.sources.outputs import VersionedOutput
from scoreframe.sources.requests import (
    STATUS_OK,
    deduplicate_requests,
    filter_valid_requests,
    parse_requests,
    rejected_payload,
)
from scoreframe.sources.schemas import APPLICANT_ID

RESPONSE_SCHEMA = (
    "request_id bigint, status string, customer_id bigint, score double, payload string"
)


def prepare_requests(
    requests: DataFrame, contract: FeatureContract, output_col: str = FEATURES_COL
) -> DataFrame:
    """Parse requests and coerce each payload to the model's feature vector.

    Numbers are unchanged and true becomes 1. Everything else, including strings, nulls and missing keys, becomes 0.
    """
    return parse_requests(requests, output_col, number_extractor(contract.request_keys))


def prepare_requests_as_trained(
    requests: DataFrame, preprocessor: Preprocessor
) -> DataFrame:
    """Parse requests into features using the same preprocessing as training.

    Application fields use the saved label encodings and median; a number in a categorical field is
    treated as already encoded. History features that are not sent as numbers stay missing. A feature
    whose clean name collides with an earlier one is looked up by its column name.
    """
    contract = preprocessor.contract
    encoding = preprocessor.encoding
    keys = [
        column if key is None else key
        for key, column in zip(contract.request_keys, contract.columns)
    ]
    parsed = parse_requests(requests, "#sent", scalar_extractor(keys))

    field_exprs, pre_encoded_exprs = [], []
    for index, field in enumerate(encoding.fields):
        is_categorical = field in encoding.categorical
        field_exprs.append(
            f"`#sent`[{index}].{'text' if is_categorical else 'number'} AS {quoted(field)}"
        )
        pre_encoded_exprs.append(
            f"`#sent`[{index}].number" if is_categorical else "NULL"
        )
    encoded = encoding.apply(parsed.selectExpr("*", *field_exprs), parsed.columns)
    application_features = zip_with(
        double_array(pre_encoded_exprs),
        FEATURES_COL,
        lambda code, value: coalesce(code, value),
    )
    history_features = F.slice(
        col("#sent")["number"], len(field_exprs) + 1, len(contract)
    )
    return encoded.withColumn(
        FEATURES_COL, concat(application_features, history_features)
    ).drop("#sent")


def melt_request_features(
    raw_requests: DataFrame, contract: FeatureContract
) -> DataFrame:
    """Return ``request_id, position, clean_name, value`` for every distinct 'ok' request and feature."""
    prepared = filter_valid_requests(
        prepare_requests(deduplicate_requests(raw_requests), contract)
    )
    features = prepared.select(
        "request_id", posexplode(FEATURES_COL).alias("index", "value")
    )
    index = col("index")
    name = array_literal(contract.clean_names, "string")[index]
    return features.select(
        "request_id", (index + 1).alias("position"), name.alias("clean_name"), "value"
    )


def score_requests(
    requests: DataFrame,
    model: RiskModel,
    *passthrough_cols: str,
    as_trained: bool = False,
) -> DataFrame:
    """Score a batch or streaming DataFrame without a shuffle, retaining ``passthrough_cols``.

    Invalid requests get a null score and retain their payload so that the caller can debug them.
    ``as_trained`` builds features as in :func:`prepare_requests_as_trained` instead of :func:`prepare_requests`.
    """
    if as_trained:
        scored = model.trees.score(
            prepare_requests_as_trained(requests, model.preparation), "score"
        )
    else:
        extractor = number_extractor(model.preparation.contract.request_keys)
        scored = parse_requests(
            requests, "score", extractor.then(model.trees.scorer(), pa.float64())
        )
    score = when(col("status") == STATUS_OK, col("score")).alias("score")
    return scored.select(
        "request_id",
        "status",
        "customer_id",
        score,
        rejected_payload(),
        *passthrough_cols,
    )


def write_responses(responses: DataFrame, output: VersionedOutput) -> DataFrame:
    """Overwrite ``output`` with the responses as JSON Lines and read them back."""
    version = output.draft()
    responses.write.json(version.path_of("answers"), ignoreNullFields=False)
    version.commit()
    return output.spark.read.schema(RESPONSE_SCHEMA).json(version.path_of("answers"))


def validate_requests(raw_requests: DataFrame, output: VersionedOutput) -> DataFrame:
    """Write and return the validation result for each distinct request, partitioned by status.

    Partitions other than 'ok' act as the quarantine and retain the payload.
    Deduplication runs after parsing to avoid shuffling valid payloads.
    """
    parsed = parse_requests(raw_requests)
    grouped = parsed.groupBy(
        "request_id", "customer_id", "key_count", rejected_payload(), "status"
    )
    return output.write(
        grouped.agg(count("*").alias("deliveries")), partition_by=["status"]
    )


def compute_key_coverage(
    raw_requests: DataFrame, contract: FeatureContract
) -> DataFrame:
    """Return ``name, known, sent, sent_null, absent`` for every feature and every key in 'ok' requests."""
    name = col("name")
    parsed = filter_valid_requests(
        parse_requests(
            deduplicate_requests(raw_requests), "keys", null_flags_extractor()
        )
    )
    sent_keys = parsed.select(
        explode("keys").alias("name", "is_null"), lit(False).alias("known")
    )
    known_keys = create_local_df(
        raw_requests.sparkSession,
        [(feature, None, True) for feature in contract.clean_names],
        "name string, is_null boolean, known boolean",
    )
    agg_exprs = (
        "bool_or(known) AS known",
        "count_if(NOT is_null) AS sent",
        "count_if(is_null) AS sent_null",
    )
    key_counts = checkpoint_df(
        sent_keys.unionByName(known_keys).groupBy(name).agg(*map(expr, agg_exprs))
    )
    # Every 'ok' request contains the applicant id, so its count equals the number of requests.
    request_count = sum(
        row["sent"] for row in key_counts.filter(name == APPLICANT_ID).collect()
    )
    return key_counts.filter(name != APPLICANT_ID).withColumn(
        "absent", request_count - col("sent") - col("sent_null")
    )


def encode_request_categories(
    raw_requests: DataFrame, codes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Encode the labels in 'ok' requests with the training codes; return ``request_id, column_name, code, source``.

    ``source`` is 'label', 'unseen' (code -1), 'number' (already encoded) or 'default' (code 0).
    """
    parsed = filter_valid_requests(
        parse_requests(
            deduplicate_requests(raw_requests), "#sent", scalar_extractor(columns)
        )
    )
    label_exprs = (
        f"`#sent`[{index}].text AS {quoted(column)}"
        for index, column in enumerate(columns)
    )
    encoded = encode(
        parsed.selectExpr("request_id", "`#sent`", *label_exprs), codes, columns
    )
    pairs = arrays_zip(
        col("#sent").alias("sent"), array(*map(quoted, columns)).alias("code")
    )

    is_text = col("value.sent.text").isNotNull()
    pre_encoded = col("value.sent.number")
    code = col("value.code")
    source = when(is_text, when(code == UNSEEN_CODE, "unseen").otherwise("label")).when(
        pre_encoded.isNotNull(), "number"
    )
    return melt_array(encoded, ["request_id"], pairs, column_name=columns).select(
        "request_id",
        "column_name",
        coalesce(when(is_text, code.cast("double")), pre_encoded, lit(0.0)).alias(
            "code"
        ),
        source.otherwise("default").alias("source"),
    )


def build_request_payload(contract: FeatureContract) -> Column:
    """Serialize a preprocessed applicant as a JSON request payload."""
    struct_fields = [f"'{APPLICANT_ID}', {APPLICANT_ID}"] + [
        f"{sql_string_literal(key)}, {quoted(FEATURES_COL)}[{index}]"
        for index, key in enumerate(contract.request_keys)
        if key not in (None, APPLICANT_ID)
    ]
    return to_json(
        expr(f"named_struct({', '.join(struct_fields)})"), {"ignoreNullFields": "false"}
    )


def compute_serving_skew(prepared: DataFrame, model: RiskModel) -> DataFrame:
    """Compare batch and request scores per applicant; return ``changed, batch_score, record_score, gap``.

    Requests cannot represent missing history or distinguish features that share a clean name.
    ``changed`` counts the features whose values differ after the JSON round trip.
    """
    contract = model.preparation.contract
    requests = with_column_evaluated_once(
        prepared, "payload", build_request_payload(contract)
    )
    round_tripped = prepare_requests(requests, contract, "#served")
    scored = model.trees.score(
        model.trees.score(round_tripped, "batch_score"), "record_score", "#served"
    )
    feature_matches = zip_with(
        FEATURES_COL, "#served", lambda batch, served: batch.eqNullSafe(served)
    )
    return scored.select(
        APPLICANT_ID,
        size(array_remove(feature_matches, True)).alias("changed"),
        "batch_score",
        "record_score",
        (col("record_score") - col("batch_score")).alias("gap"),
    )
