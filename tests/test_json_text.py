"""Tests for parsing JSON from columns and daily partitions. Malformed bodies are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.types import StructType

from dockwind.functions.json_text import (
    is_safe_for_json_reader,
    is_well_formed,
    extract_array_elements,
    parse,
    extract_text,
)
from dockwind.quality.landed_files import infer_schemas
from dockwind.sources.json_lines import JsonLines
from tests.builders import create_df, build_landed_file_row, table, utc
from tests.compare import (
    evaluate_expression,
    collect_sorted_tuples,
    collect_sorted_values,
)

SCHEMA = "a string, items array<struct<x string>>"
LANDED_AT = utc("18 00:00:00.000001")
NUMBERS = ["1.50", "0.00001", "-0", "1e3", "-99.0", "1234567890" * 5]
JSON_LOOKALIKES = [
    ": 5,",
    'x":5,',
    '"a":{',
    '{"x": 1.50}',
    "\\",
    'a\\":1}',
    "😀\n",
    "}]",
    "",
]
# Maps each well-formed body to its expected `a` and `items.x` values.
VALID_CASES = {
    "{}": (None, None),
    **{f'{{"測": "站", "a" : {n} , "items":[{{"x":{n}}}]}}': (n, [n]) for n in NUMBERS},
    **{
        json.dumps({"other": text, "a": text}): (text, None) for text in JSON_LOOKALIKES
    },
    ' {"a": 1.50,\r\n"items": [{"x":\n2.50, "@u": [true, 2]}]}\n': ("1.50", ["2.50"]),
    '{"a": {"b": 1}, "items": [{"x": []}, {"x": 2}]}': (None, [None, "2"]),
    '{"items": [1, {"x": 2.0}, [3], null], "a": "kept"}': (
        "kept",
        [None, "2.0", None, None],
    ),
    '{"items": [{"x": 1}, "7", "{}"]}': (None, ["1", None, None]),
    '{"items": {"x": 1}, "a": "kept"}': ("kept", None),
    '{"A": "other key", "text": "x", "document": 1}': (None, None),
    '{"a": "first", "a": "last", "items": []}': ("last", []),
    '{"a": 1, "a": "2", "items": ["a\\"bc", "7", {"x": "y"}]}': (
        "2",
        [None, None, "y"],
    ),
    '{"__end": "x", "a": "kept"}': ("kept", None),
}
INVALID_BODIES = [
    *(None, "", " ", "null", "[]", "[{}]", '"a"', "1", "<html>\0é"),
    *(
        '{"a": 1',
        '{"a": "x',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": 01}',
        '{"a": NaN}',
    ),
    *('{"a": {"b": tru}}', '{"a": "\t"}', '{"a": "\\x"}', chr(0xFEFF) + "{}"),
    *("{} x", "{}{}", "{},{}", "{}]", '{},{"__end":"1"}]', '{},"n":{}'),
]
BODIES = [*VALID_CASES, *INVALID_BODIES]


@pytest.fixture
def lines(spark, store) -> JsonLines:
    """Write every body with its index to one daily partition and return the dataset."""
    dataset = JsonLines("lines", StructType.fromDDL("n int, at timestamp"), "body")
    rows = [(n, LANDED_AT, body, date(2026, 5, 18)) for n, body in enumerate(BODIES)]
    files_df = create_df(
        spark, "n int, at timestamp, body string, folder_day date", rows
    )
    is_reader_safe = is_safe_for_json_reader("body", StructType.fromDDL(SCHEMA))
    store.replace(dataset.table, dataset.encode(files_df, is_reader_safe))
    return dataset


def assert_same_items(actual: list[list[str] | None]) -> None:
    def parse_lossless(text: str):
        return json.loads(text, parse_int=lambda n: (n,), parse_float=lambda n: (n,))

    for body, elements in zip(VALID_CASES, actual, strict=True):
        expected = parse_lossless(body).get("items")
        if isinstance(expected, list):
            assert [
                parse_lossless(element or "null") for element in elements
            ] == expected
            assert not any("\n" in element for element in filter(None, elements))
        else:
            assert elements is None


def test_is_well_formed_requires_exactly_one_valid_object(spark):
    assert evaluate_expression(spark, is_well_formed("v"), BODIES) == [
        body in VALID_CASES for body in BODIES
    ]


def test_parse_preserves_numeric_literals_and_nulls_type_mismatches(spark):
    parsed = parse("v", StructType.fromDDL(SCHEMA))
    actual = zip(
        evaluate_expression(spark, parsed["a"], VALID_CASES),
        evaluate_expression(spark, parsed["items"]["x"], VALID_CASES),
    )
    assert list(actual) == list(VALID_CASES.values())


def test_array_elements_preserve_values_and_contain_no_newlines(spark):
    assert_same_items(
        evaluate_expression(spark, extract_array_elements("v", "items"), VALID_CASES)
    )


def test_extract_text_returns_null_for_missing_path(spark):
    bodies = [
        '{"a": {"b": "x"}}',
        '{"a": {}}',
        '{"a": null}',
        '{"a": 1}',
        '{"a": [{"b": "x"}]}',
    ]
    assert evaluate_expression(spark, extract_text("v", "a.b"), bodies) == [
        "x",
        None,
        None,
        None,
        None,
    ]


def test_json_lines_round_trip_preserves_bodies_and_timestamps(store, lines):
    assert collect_sorted_tuples(lines.texts(store), "n", "body") == list(
        enumerate(BODIES)
    )
    assert set(collect_sorted_values(lines.texts(store), "at")) == {LANDED_AT}
    assert [
        body for _, body in collect_sorted_tuples(lines.malformed(store), "n", "body")
    ] == INVALID_BODIES


def test_reader_safe_bodies_are_stored_verbatim(store, lines):
    assert any(
        BODIES[1] in line
        for line in collect_sorted_values(store.read(lines.table), "value")
    )


def test_json_lines_parsing_matches_column_expressions(store, lines):
    documents_df = lines.documents(store, None, StructType.fromDDL(SCHEMA))
    actual = [
        row[1:]
        for row in collect_sorted_tuples(documents_df, "n", "body.a", "body.items.x")
    ]
    assert actual == list(VALID_CASES.values())
    arrays_df = lines.lists(store, None, "items")
    assert_same_items(
        [items for _, items in collect_sorted_tuples(arrays_df, "n", "body")]
    )


def test_schema_inference_handles_deep_nesting_and_keeps_last_duplicate_key(spark):
    body = ' {"k": "first", "k": 2, "a": ' + "[" * 30 + '"{", "object"' + "]" * 30 + "}"
    fields_df = infer_schemas(
        table(
            spark, "landed_files", [build_landed_file_row(1, "bike", LANDED_AT, body)]
        )
    )
    assert collect_sorted_tuples(
        fields_df, "field_path", "inferred_type", "value_count"
    )[1:] == [
        ("a" + "[]" * 30, "string", 2),
        ("k", "integer", 1),
    ]


def test_schema_inference_derives_leaf_types_from_literals(spark):
    bodies = [
        '{"i": 1, "f": 1, "s": 1, "b": true, "mixed": true, "deep": [[{"@k": 1e2}]], "none": null}',
        '{"i": 123456789012345678901234567890, "f": 1.0, "s": "1", "mixed": 0, "none": [{}]}',
    ]
    files = [
        build_landed_file_row(n, "bike", utc("18 01:00"), body)
        for n, body in enumerate(bodies)
    ]
    fields_df = infer_schemas(table(spark, "landed_files", files)).filter(
        "field_path IS NOT NULL"
    )
    assert collect_sorted_tuples(
        fields_df, "field_path", "inferred_type", "file_count"
    ) == [
        ("b", "boolean", 1),
        ("deep[][].@k", "float", 1),
        ("f", "float", 2),
        ("i", "integer", 2),
        ("mixed", "string", 2),
        ("s", "string", 2),
    ]
