"""Tests that JSON parsing in Spark matches Python's parser. Malformed inputs are synthetic."""

import json
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, lit

from docketry.functions import json_text, variants
from docketry.sources.landing import (
    first_present_member,
    is_record,
    member,
    parse_lines,
    reject_reason,
    with_text_columns,
)
from tests.builders import make_df
from tests.support import assert_same_rows, rows

KEYS = st.sampled_from(
    ["id", "ID", "tag", "", "fault", "pair", "_seal", "é"]
) | st.text(max_size=3)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**20), 10**20) | st.text(max_size=8),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(KEYS, children, max_size=3),
    max_leaves=6,
)
OBJECTS = st.lists(st.dictionaries(KEYS, VALUES, max_size=4), min_size=20, max_size=40)
few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def lines(spark, texts):
    return make_df(spark, list(enumerate(texts)), "number int, line string")


def serialize_json_variants(objects) -> list[str]:
    dump_options = [
        {},
        {"ensure_ascii": False},
        {"indent": 2},
        {"separators": (",", ":")},
    ]
    return [
        json.dumps(value, **options) for value in objects for options in dump_options
    ]


def expected_reason(text: str) -> str | None:
    if not text.strip(" \t\r\n"):
        return "blank"
    try:
        return None if isinstance(json.loads(text), dict) else "not_an_object"
    except ValueError:
        return "invalid_json"


@pytest.mark.parametrize("keys", [[], ["id", "court"]], ids=["skip", "decode"])
def test_malformed_json_rejection_matches_python_parser(spark, keys):
    rng = random.Random(3)
    valid_json = '{"id": 12, "court": {"slug": "a\\n\\u00e9"}, "list": [1.5e3, true, null, {}], "x": "y"}'

    def mutate_json() -> str:
        start = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(
            ["", *'{}[]",:\\ 0-.x\t\n', "},{", "]}", "/**/", valid_json]
        )
        return (
            valid_json[:start]
            + inserted
            + valid_json[start + rng.choice([0, 1, 2, 999]) :]
        )

    texts = [mutate_json() for _ in range(3000)]
    reasons = parse_lines(lines(spark, texts), keys).select("line", reject_reason())
    assert_same_rows(reasons, [(text, expected_reason(text)) for text in texts])


@few_examples
@given(objects=OBJECTS)
def test_upserting_key_preserves_other_fields(spark, objects):
    texts = serialize_json_variants(objects)
    tagged = json_text.upsert_json_keys("line", {"tag": lit('say "}"')})
    for index, line in rows(lines(spark, texts).select("number", tagged)):
        assert "\n" not in line and "\r" not in line
        assert json.loads(line) == json.loads(texts[index]) | {"tag": 'say "}"'}


@few_examples
@given(objects=OBJECTS)
def test_distinguishes_missing_key_from_null_value(spark, objects):
    texts = serialize_json_variants(objects)
    parsed_df = with_text_columns(
        parse_lines(lines(spark, texts), ["id"]), id=first_present_member(member("id"))
    )
    for index, is_valid, actual in rows(parsed_df.select("number", is_record(), "id")):
        expected = json.loads(texts[index]).get("id", "")
        assert is_valid
        assert (
            actual
            if expected is None or isinstance(expected, str)
            else json.loads(actual)
        ) == expected


def test_duplicate_keys_resolve_to_last_value(spark):
    text = '{"id": 1, "court": {"slug": "a", "slug": "b"}, "\\u0069d": 2}'
    parsed_df = parse_lines(lines(spark, [text]), ["id", "court"])
    parsed_df = with_text_columns(
        parsed_df, id=member("id"), slug=member("court", "slug")
    )
    assert rows(parsed_df.select("id", "slug")) == [("2", "b")]


def test_extracts_json_value_type_and_text(spark):
    expected = [
        ("null", "null", None),
        ("true", "boolean", "true"),
        ("1850", "number", "1850"),
        ("1850.0", "number", "1850.0"),
        ("-0.25", "number", "-0.25"),
        ("12345678901234567890123", "number", "12345678901234567890123"),
        ('"1850"', "string", "1850"),
        ('""', "string", ""),
        ('[1, "a"]', "array", '[1,"a"]'),
        ("{}", "object", "{}"),
    ]
    value = json_text.parse_value(col("line"))
    record = format_string('{"a": %s}', "line")
    path = lit([json_text.key_pattern("a")])
    actual = lines(spark, [text for text, *_ in expected]).select(
        "line", variants.json_type(value), json_text.value_text(value, record, path)
    )
    assert_same_rows(actual, expected)


@few_examples
@given(objects=OBJECTS)
def test_parse_array_extracts_items_with_arbitrary_nesting(spark, objects):
    deeply_nested = json.loads("[" * 30 + '"],\\"", {}' + "]" * 30)
    arrays = [
        [],
        *([value, "a,]", value] for value in objects),
        [objects[0], deeply_nested, 1, [deeply_nested]],
    ]
    texts = serialize_json_variants(arrays) + [
        "[1],[2]",
        '[1]],"":[[2]',
        "[1,]",
        "[1] x",
        "[",
        "{}",
    ]
    actual = rows(lines(spark, texts).select("line", json_text.parse_array("line")))
    for text, items in actual:
        expected = (
            json.loads(text) if expected_reason(text) == "not_an_object" else None
        )
        assert (items and list(map(json.loads, items))) == expected
