"""Jobs that process the scoring service's request logs. Requests logged more than once are deduplicated.

Scoring jobs load the champion model from ``output_dir`` and fail if there is none. If ``output_dir``
is omitted, they first publish a trial model to scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from courtform.models import scoring, signature
from courtform.models.features import LABEL
from courtform.plans.datasets.jobs import model_feature_table
from courtform.plans.inputs import load_clean_results
from courtform.plans.training.champion import load_champion, publish_trial_model
from courtform.sources import payloads
from courtform.sources.input_tables import load
from courtform.storage.scratch import materialize
from courtform.storage.tables import overwrite_output, write_table


def _load_record_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.decode_records(load(spark, data_dir, "record_requests"))


def _load_split_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.decode_split(load(spark, data_dir, "split_requests"))


def _score_backlog(
    spark: SparkSession,
    data_dir: str,
    requests: DataFrame,
    output_dir: str | None,
    payload_format: str,
) -> DataFrame:
    output_dir = output_dir or publish_trial_model(spark, data_dir)
    scored = materialize(
        scoring.score_requests(requests, load_champion(spark, output_dir))
    )
    overwrite_output(
        scoring.build_responses(scored),
        f"{output_dir}/{payload_format}_responses",
        "json",
    )
    write_table(
        scoring.get_rejected_requests(scored),
        f"{output_dir}/{payload_format}_quarantine",
    )
    return scored.select("request_id", "status", "records", "predictions")


def parse_record_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid record-format requests into one row of numeric model inputs per match."""
    return payloads.explode_input_records(_load_record_requests(spark, data_dir))


def parse_split_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid split-format requests into one row of numeric model inputs per match, with its index."""
    return payloads.explode_input_records(_load_split_requests(spark, data_dir))


def validate_record_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record-format request and report any errors."""
    return payloads.validate_requests(_load_record_requests(spark, data_dir))


def validate_split_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each split-format request and report any errors."""
    return payloads.validate_requests(_load_split_requests(spark, data_dir))


def encode_split_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feature table row as a split-format request for replay against a scoring service."""
    payload = payloads.build_split_payload(index="row_id")
    return model_feature_table(spark, data_dir).select(
        "row_id", LABEL, payload.alias("payload")
    )


def request_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between request inputs and the model's training data."""
    return scoring.input_drift(
        _load_record_requests(spark, data_dir), load_clean_results(spark, data_dir)
    )


def score_record_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score record-format requests with the champion model, writing JSON responses and quarantining rejects."""
    return _score_backlog(
        spark, data_dir, _load_record_requests(spark, data_dir), output_dir, "record"
    )


def score_split_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score split-format requests with the champion model, writing JSON responses and quarantining rejects."""
    return _score_backlog(
        spark, data_dir, _load_split_requests(spark, data_dir), output_dir, "split"
    )


def enforce_model_signature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the split-format records that match the champion model's signature, and return all violations.

    Predictions are written to ``signed_predictions`` and violations to ``signature_problems``.
    """
    output_dir = output_dir or publish_trial_model(spark, data_dir)
    champion = load_champion(spark, output_dir)
    records = materialize(
        signature.checked_records(
            _load_split_requests(spark, data_dir), champion.inputs
        )
    )
    scored = champion.predict(records.filter("size(problems) = 0"))
    write_table(
        scored.select("request_id", "pos", "row_index", *champion.outputs),
        f"{output_dir}/signed_predictions",
    )
    return write_table(
        records.selectExpr("request_id", "pos", "inline(problems)"),
        f"{output_dir}/signature_problems",
    )
