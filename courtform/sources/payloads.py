"""Decoding and encoding of JSON scoring request payloads.

* Records format: ``{"data": [{"<input>": value, ...}, ...]}``
* Split format: ``{"dataframe_split": {"index": [...], "columns": [...], "data": [[...], ...]}}``

Both decode to one row per request, deduplicated by ``request_id``, with these columns:

* ``is_json``: whether the body is exactly one well-formed JSON value.
* ``records``: one map of key to string value per record; null if the request is invalid.
* ``booleans``: the same maps with JSON true and false as 1 and 0, since ``records`` cannot distinguish
  them from the strings "true" and "false". Only populated when the body contains one of these words.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    forall,
    format_string,
    isnotnull,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from courtform.functions.arrays import once, string_array_literal
from courtform.functions.numbers import parse_double
from courtform.schemas import MODEL_INPUTS
from courtform.session import configure

# Spark rejects JSON numbers over 1,000 digits. Their integer, fraction or exponent part has at least this many.
_LONG_DIGITS_PATTERN = "[0-9]{300}"
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z"
# Matches a string literal, a run of numeric characters, or the text between them.
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.?)*+"?|[-+.eE0-9]++|[^-+.eE0-9"]++'


def _normalize_long_numbers(body: Column) -> Column:
    """Replace each oversized numeric literal with the nearest double, leaving strings unchanged."""

    def normalize_token(token: Column) -> Column:
        rounded = replace(
            token.try_cast("double").cast("string"), lit("Infinity"), lit("1e999")
        )
        return when(
            token.rlike(_LONG_DIGITS_PATTERN) & token.rlike(_JSON_NUMBER_PATTERN),
            rounded,
        ).otherwise(token)

    return array_join(
        transform(
            regexp_extract_all(body, lit(_JSON_TOKEN_PATTERN), 0), normalize_token
        ),
        "",
    )


def _parse_json_body(requests_df: DataFrame) -> DataFrame:
    """Add ``parsed``, a variant array whose first element is the parsed body, and the ``is_json`` flag.

    Spark ignores anything after the first JSON value. To detect trailing content, the body is wrapped
    in an array whose second element must be a sentinel: the body's own hash.
    """
    configure(requests_df.sparkSession)
    body = col("body")
    sentinel = xxhash64("body").cast("string")
    normalized_body = when(
        body.rlike(_LONG_DIGITS_PATTERN), _normalize_long_numbers(body)
    ).otherwise(body)
    wrapped_body = concat(lit("["), normalized_body, lit(","), sentinel, lit("]"))
    parsed_df = requests_df.withColumn("parsed", once(try_parse_json(wrapped_body)))
    return parsed_df.withColumn(
        "is_json", try_variant_get("parsed", "$[1]", "string").eqNullSafe(sentinel)
    )


def _extract_json_field(path: str, dtype: str) -> Column:
    """Extract a field of the body as ``dtype``. Values that cannot be cast become null, at any nesting level."""
    return when(col("is_json"), try_variant_get("parsed", f"$[0].{path}", dtype))


def _may_contain_booleans() -> Column:
    return col("records").isNotNull() & (
        col("body").contains("true") | col("body").contains("false")
    )


def decode_records(requests_df: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Decode requests in records format. If a record has duplicate keys, the last value is used.

    Set ``keep_repeats`` to skip request deduplication, which avoids shuffling the bodies.
    """
    return (
        _parse_json_body(
            requests_df if keep_repeats else requests_df.dropDuplicates(["request_id"])
        )
        .withColumn(
            "records", once(_extract_json_field("data", "array<map<string, string>>"))
        )
        .withColumn("records", when(forall("records", isnotnull), col("records")))
        .withColumn(
            "booleans",
            when(
                _may_contain_booleans(),
                _extract_json_field("data", "array<map<string, double>>"),
            ),
        )
        .drop("parsed")
    )


def decode_split(requests_df: DataFrame) -> DataFrame:
    """Decode requests in split format, adding their index entries as ``row_index``.

    A request is valid if its index contains integers, its columns are distinct strings, and its data has
    one array per index entry with one value per column.
    """
    column_names = col("names")

    def all_of_type(field: str, dtype: str) -> Column:
        elements = _extract_json_field(f"dataframe_split.{field}", "array<variant>")
        return forall(elements, lambda element: schema_of_variant(element) == dtype)

    def rows_to_maps(rows: Column) -> Column:
        return transform(rows, lambda values: map_from_arrays(column_names, values))

    is_valid = (
        all_of_type("index", "BIGINT")
        & all_of_type("columns", "STRING")
        & (size(array_distinct(column_names)) == size(column_names))
        & (size("data") == size("row_index"))
        & forall("data", lambda values: size(values) == size(column_names))
    )
    payload_fields = {
        "row_index": _extract_json_field("dataframe_split.index", "array<long>"),
        "names": _extract_json_field("dataframe_split.columns", "array<string>"),
        "data": _extract_json_field("dataframe_split.data", "array<array<string>>"),
    }
    booleans = rows_to_maps(
        _extract_json_field("dataframe_split.data", "array<array<double>>")
    )
    return (
        _parse_json_body(requests_df.dropDuplicates(["request_id"]))
        .withColumns(payload_fields)
        .withColumn("records", once(when(is_valid, rows_to_maps(col("data")))))
        .withColumn("booleans", when(_may_contain_booleans(), booleans))
        .drop("parsed", "names", "data")
    )


def explode_input_records(
    decoded_df: DataFrame,
    input_cols: Sequence[str] = MODEL_INPUTS,
    keep: Sequence[str] = ("request_id",),
    keep_empty: bool = False,
    raw_record_col: str | None = None,
) -> DataFrame:
    """Explode requests into one row per record, with the ``keep`` columns, the position ``pos``,
    ``row_index`` (split format only), and a double column for each input.

    Numbers keep their value, booleans become 1 and 0, and decimal strings are parsed. Anything else
    becomes null. With ``keep_empty``, a request without records yields one row with a null ``pos``.
    ``raw_record_col`` names an optional output column for the record's map of raw string values.
    """
    index_cols = ["row_index"] if "row_index" in decoded_df.columns else []
    records = arrays_zip(
        "records", coalesce("booleans", array()).alias("booleans"), *index_cols
    )
    explode_func = posexplode_outer if keep_empty else posexplode
    exploded_df = decoded_df.select(*keep, explode_func(records).alias("pos", "record"))

    def to_double(name: Column, raw_value: Column) -> Column:
        boolean_value = try_element_at("record.booleans", name)
        return when(raw_value.isin("true", "false"), boolean_value).otherwise(
            parse_double(raw_value)
        )

    input_names = string_array_literal(input_cols)
    raw_values = transform(
        input_names, lambda name: try_element_at("record.records", name)
    )
    return exploded_df.withColumn(
        "numbers", zip_with(input_names, raw_values, to_double)
    ).selectExpr(
        *keep,
        "pos",
        *(f"record.{name}" for name in index_cols),
        *([f"record.records AS {raw_record_col}"] if raw_record_col else []),
        *(f"numbers[{i}] AS `{name}`" for i, name in enumerate(input_cols)),
    )


def validate_requests(
    decoded_df: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return each request's validation status, with counts of its records, missing inputs and unknown keys."""
    keys = array_distinct(flatten(transform("records", map_keys)))
    status = (
        when(~col("is_json"), "not_json")
        .when(col("records").isNull(), "bad_envelope")
        .when(col("records") == 0, "empty")
        .when(col("missing_inputs") > 0, "missing_inputs")
        .otherwise("ok")
    )
    return (
        decoded_df.withColumns({"keys": keys, "records": array_size("records")})
        .withColumn(
            "missing_inputs",
            array_size(array_except(string_array_literal(input_cols), "keys")),
        )
        .withColumn(
            "unknown_keys",
            array_size(array_except("keys", string_array_literal(input_cols))),
        )
        .select(
            "request_id",
            status.alias("status"),
            "records",
            "missing_inputs",
            "unknown_keys",
        )
    )


def build_split_payload(index: str, input_cols: Sequence[str] = MODEL_INPUTS) -> Column:
    """Serialize a numeric row as a split-format payload. Values keep their type, so large IDs lose no precision."""
    values_sql = ", ".join(
        f"IF(abs(double(`{name}`)) < double('inf'), string(`{name}`), 'null')"
        for name in input_cols
    )
    return format_string(
        '{"dataframe_split":{"index":[%s],"columns":%s,"data":[[%s]]}}',
        index,
        lit(json.dumps(list(input_cols), separators=(",", ":"))),
        expr(f"concat_ws(',', {values_sql})"),
    )
