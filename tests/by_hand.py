"""Plain-Python reference implementation of the feed and scoring request rules, used to verify the Spark jobs."""

import csv
import json
import math
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime

from courtform.schemas import MODEL_INPUTS
from courtform.sources.csv_feed import FileKind
from tests.checks import read_input_rows

DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
NULL_MARKERS = {"", "NA", "N/A", "NaN", "null"}
INVALID_JSON = object()


def fields(line: str) -> list[str] | None:
    """Parse a CSV line into fields, or return None if it has an unterminated quote."""
    rows = list(csv.reader([line, "next"]))
    return rows[0] if len(rows) == 2 else None


def _cast_cell(text: str, data_type: str):
    if data_type == "string":
        return text
    if not re.fullmatch(
        r"\d{8}" if data_type == "date" else r"[+-]?\d+(\.\d+)?", text, re.ASCII
    ):
        raise ValueError(text)
    if data_type == "date":
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    if data_type == "double":
        return float(text)
    integer_part, _, fraction = text.partition(".")
    limit = 2**31 if data_type == "int" else 2**63
    if fraction.strip("0") or not -limit <= int(integer_part) < limit:
        raise ValueError(text)
    return int(integer_part)


@dataclass
class Delivery:
    file_id: int
    folder: str
    file_name: str
    modified_at: datetime
    header: list[str]
    lines: dict[int, str]

    @property
    def file(self) -> dict:
        return {"folder": self.folder, "file_name": self.file_name}

    def is_a(self, kind: FileKind) -> bool:
        return bool(re.fullmatch(kind.file_pattern, self.file_name))

    def _read(self, line: str, kind: FileKind) -> dict | str:
        values = fields(line)
        if values is None or len(values) != len(self.header):
            return "field_count"
        cells = {
            name: value
            for name, value in zip(self.header, values)
            if value not in NULL_MARKERS
        }
        if not cells.keys() >= set(kind.required):
            return "missing_key"
        row, errors = {}, set()
        for field in kind.schema:
            column_type = field.dataType.simpleString()
            try:
                row[field.name] = (
                    _cast_cell(cells[field.name], column_type)
                    if field.name in cells
                    else None
                )
            except ValueError:
                errors.add("bad_date" if column_type == "date" else "bad_number")
        return min(errors) if errors else row

    def rows(self, kind: FileKind) -> list[dict]:
        return [
            row
            for line in self.lines.values()
            if isinstance(row := self._read(line, kind), dict)
        ]

    def faults(self, kind: FileKind) -> list[dict]:
        return [
            {
                "file_id": self.file_id,
                "line_no": line_no,
                "reason": reason,
                "line_text": line,
            }
            for line_no, line in self.lines.items()
            if isinstance(reason := self._read(line, kind), str)
        ]


def deliveries(data_dir: str) -> list[Delivery]:
    feed_lines = read_input_rows(data_dir, "feed_lines")
    deliveries_by_id = {
        row["file_id"]: Delivery(
            *(row[name] for name in ("file_id", "folder", "file_name", "modified_at")),
            header=fields(
                row["line_text"].removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
            ),
            lines={},
        )
        for row in feed_lines
        if row["line_no"] == 0
    }
    for row in feed_lines:
        if row["line_no"] and row["line_text"]:
            deliveries_by_id[row["file_id"]].lines[row["line_no"]] = row["line_text"]
    return list(deliveries_by_id.values())


def file_histories(data_dir: str, kind: FileKind | None = None) -> list[list[Delivery]]:
    """Group deliveries by file, ordered from oldest to newest."""
    histories = defaultdict(list)
    for delivery in sorted(
        deliveries(data_dir), key=lambda d: (d.modified_at, d.file_id)
    ):
        if kind is None or delivery.is_a(kind):
            histories[delivery.folder, delivery.file_name].append(delivery)
    return list(histories.values())


def read_distinct_requests(data_dir: str, table: str) -> list[dict]:
    """Read requests deduplicated by ID, adding the parsed ``document`` and its ``records`` (None if invalid)."""
    decode = _decode_record_form if table == "record_requests" else _decode_split_form
    requests = {
        row["request_id"]: row | {"document": _parse_json_body(row["body"])}
        for row in read_input_rows(data_dir, table)
    }
    return [
        request | {"records": decode(request["document"])}
        for request in requests.values()
    ]


def _parse_json_body(body: str | None):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def _is_list_of(value, element_type: type) -> bool:
    return isinstance(value, list) and all(
        type(element) is element_type for element in value
    )


def _decode_record_form(document) -> list[dict] | None:
    return (
        document["data"]
        if isinstance(document, dict) and _is_list_of(document.get("data"), dict)
        else None
    )


def _decode_split_form(document) -> list[dict] | None:
    split = document.get("dataframe_split") if isinstance(document, dict) else None
    if not isinstance(split, dict):
        return None
    index, columns, data = (split.get(name) for name in ("index", "columns", "data"))
    if not (
        _is_list_of(index, int)
        and _is_list_of(columns, str)
        and _is_list_of(data, list)
    ):
        return None
    if (
        len(set(columns)) < len(columns)
        or len(data) != len(index)
        or any(len(row) != len(columns) for row in data)
    ):
        return None
    return [dict(zip(columns, row)) for row in data]


def extract_model_inputs(record: dict) -> dict[str, float | None]:
    def parse_number(value) -> float | None:
        if (
            isinstance(value, (int, float))
            or isinstance(value, str)
            and DECIMAL.fullmatch(value.strip(" "))
        ):
            return float(value) if math.isfinite(float(value)) else None
        return None

    return {name: parse_number(record.get(name)) for name in MODEL_INPUTS}


def signature_problems(requests: list[dict], saved_types: dict[str, str]) -> list[dict]:
    """Return a row for each model input that is missing or cannot be cast losslessly to its saved type."""

    def detect_problem(
        record: dict, name: str, parsed_value: float | None
    ) -> str | None:
        bits = {"int": 31, "bigint": 63}.get(saved_types[name])
        if name not in record:
            return "absent"
        if parsed_value is None:
            return None if record[name] is None else "not_a_number"
        if bits and not parsed_value.is_integer():
            return "fraction"
        return (
            "out_of_range"
            if bits and not -(2**bits) <= int(parsed_value) < 2**bits
            else None
        )

    return [
        {
            "request_id": request["request_id"],
            "pos": pos,
            "input_name": name,
            "saved_type": saved_types[name],
        }
        | {"problem": problem, "parsed_value": parsed_value}
        for request in requests
        for pos, record in enumerate(request["records"] or [])
        for name, parsed_value in extract_model_inputs(record).items()
        if name in saved_types
        and (problem := detect_problem(record, name, parsed_value))
    ]
