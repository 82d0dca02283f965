"""Tests for decoding, validating and encoding scoring requests."""

import json
from collections import defaultdict

import pytest

from courtform.plans.calls import jobs
from courtform.plans.datasets.jobs import model_feature_table
from courtform.plans.form.jobs import player_history
from courtform.plans.streams.jobs import stream_request_traffic
from courtform.schemas import MODEL_INPUTS
from courtform.sources import payloads
from tests import by_hand
from tests.checks import (
    BackgroundJobRunner,
    assert_quantile,
    assert_same_rows,
    collect_rows,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def runs(spark, any_dir):
    with BackgroundJobRunner() as runner:
        for job in (
            *(
                stream_request_traffic,
                jobs.encode_split_payloads,
                jobs.request_input_drift,
            ),
            *(jobs.parse_record_requests, jobs.parse_split_requests),
            *(jobs.validate_record_requests, jobs.validate_split_requests),
        ):
            runner.start(job, job, spark, any_dir)
        yield runner


def test_record_format_decodes_to_model_inputs(runs, any_dir):
    expected = [
        {"request_id": request["request_id"], "pos": pos}
        | by_hand.extract_model_inputs(record)
        for request in by_hand.read_distinct_requests(any_dir, "record_requests")
        for pos, record in enumerate(request["records"] or [])
    ]
    assert runs[jobs.parse_record_requests].column_names == [
        "request_id",
        "pos",
        *MODEL_INPUTS,
    ]
    assert_same_rows(runs[jobs.parse_record_requests], expected)


def test_split_format_decodes_to_model_inputs(runs, any_dir):
    expected = [
        {
            "request_id": request["request_id"],
            "pos": pos,
            "row_index": request["document"]["dataframe_split"]["index"][pos],
        }
        | by_hand.extract_model_inputs(record)
        for request in by_hand.read_distinct_requests(any_dir, "split_requests")
        for pos, record in enumerate(request["records"] or [])
    ]
    assert_same_rows(runs[jobs.parse_split_requests], expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.validate_record_requests, "record_requests"),
        (jobs.validate_split_requests, "split_requests"),
    ],
)
def test_request_validation_matches_reference(runs, any_dir, job, table):
    def validate_request(request: dict) -> tuple:
        if request["records"] is None:
            return (
                (
                    "not_json"
                    if request["document"] is by_hand.INVALID_JSON
                    else "bad_envelope"
                ),
                None,
                None,
                None,
            )
        keys = {key for record in request["records"] for key in record}
        missing_count = len(set(MODEL_INPUTS) - keys)
        status = (
            "empty"
            if not request["records"]
            else "missing_inputs" if missing_count else "ok"
        )
        return (
            status,
            len(request["records"]),
            missing_count,
            len(keys - set(MODEL_INPUTS)),
        )

    columns = ("request_id", "status", "records", "missing_inputs", "unknown_keys")
    requests = by_hand.read_distinct_requests(any_dir, table)
    assert_same_rows(
        runs[job],
        [
            dict(zip(columns, (request["request_id"], *validate_request(request))))
            for request in requests
        ],
    )


def test_encoded_payloads_match_feature_table(runs, any_dir):
    decoded_rows = []
    for row in collect_rows(runs[jobs.encode_split_payloads]):
        ((envelope_key, split),) = json.loads(row["payload"]).items()
        assert (envelope_key, split["index"], split["columns"]) == (
            "dataframe_split",
            [row["row_id"]],
            list(MODEL_INPUTS),
        )
        (values,) = split["data"]
        decoded_rows.append(
            {"row_id": row["row_id"], "winner": row["winner"]}
            | dict(zip(MODEL_INPUTS, values))
        )
    assert_same_rows(decoded_rows, run_reference_sql(model_feature_table, any_dir))


def test_split_payload_round_trip(spark):
    values = [(7, 1e-7, None, float("nan")), (8, 1e22, 3, -0.5)]
    df = spark.createDataFrame(values, "id long, a double, b int, c double")
    requests_df = df.select(
        df.id.alias("request_id"),
        payloads.build_split_payload("id", "abc").alias("body"),
    )
    assert_same_rows(
        payloads.explode_input_records(payloads.decode_split(requests_df), "abc").drop(
            "request_id", "pos"
        ),
        [
            {"row_index": 7, "a": 1e-7, "b": None, "c": None},
            {"row_index": 8, "a": 1e22, "b": 3.0, "c": -0.5},
        ],
    )


def test_drift_report_profiles_requests_and_training_rows(runs, any_dir):
    requests = by_hand.read_distinct_requests(any_dir, "record_requests")
    sources = {
        "requests": [
            by_hand.extract_model_inputs(record)
            for request in requests
            for record in request["records"] or []
        ],
        "training": collect_rows(run_reference_sql(player_history, any_dir)),
    }
    report = collect_rows(runs[jobs.request_input_drift])
    assert (
        len({(row["source"], row["input_name"]) for row in report}) == len(report) == 16
    )
    for row in report:
        records = sources[row["source"]]
        values = [
            record[row["input_name"]]
            for record in records
            if record[row["input_name"]] is not None
        ]
        assert (row["records"], row["null_count"]) == (
            len(records),
            len(records) - len(values),
        )
        assert row["mean"] == (
            pytest.approx(sum(values) / len(values)) if values else None
        )
        for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            assert_quantile(row[name], quantile, values)


def test_streaming_traffic_counts_distinct_requests_per_hour(runs, any_dir):
    records_by_hour = defaultdict(list)
    for request in by_hand.read_distinct_requests(any_dir, "record_requests"):
        records_by_hour[
            request["sent_at"].replace(minute=0, second=0, microsecond=0)
        ].append(request["records"])
    expected = [
        {
            "hour_start": hour,
            "requests": len(record_lists),
            "rejected": record_lists.count(None),
            "records": sum(len(records or []) for records in record_lists),
            "largest_request": max(len(records or []) for records in record_lists),
        }
        for hour, record_lists in records_by_hour.items()
    ]
    assert_same_rows(runs[stream_request_traffic], expected)


def test_decodes_requests_with_arbitrarily_long_numbers(spark):
    digits = "7" * 1200
    valid_cases = {
        digits: None,
        f"-{digits}": None,
        f"0.{digits}": 7 / 9,
        f"-{digits}e-1199": -70 / 9,
        f"1e-{digits}": 0.0,
        f'"0.{digits}", "c\\"": {digits}': 7 / 9,
    }
    malformed_cases = [f"0{digits}", f"{digits}.", f'"{digits}']
    bodies = [
        f'{{"data": [{{"a": {value}, "{digits}": true}}]}}'
        for value in [*valid_cases, *malformed_cases]
    ]
    requests_df = spark.createDataFrame(
        list(enumerate(bodies)), "request_id long, body string"
    )
    decoded_df = payloads.explode_input_records(
        payloads.decode_records(requests_df), ["a", digits]
    )
    assert_same_rows(
        decoded_df,
        [
            {"request_id": i, "pos": 0, "a": a, digits: 1.0}
            for i, a in enumerate(valid_cases.values())
        ],
    )
