"""Strict JSON parsing, and extraction of raw values that preserves the source text.

Records are passed as strings, and each job decodes only the keys it needs, as VARIANT values.
Spark reformats decoded decimals, arrays and objects, so those are extracted from the raw text.
The extraction expressions are large, so their builders take column names and are cached.
"""

import json
import secrets
from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    from_json,
    get,
    instr,
    is_variant_null,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rlike,
    rtrim,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)

from docketry.functions import variants
from docketry.functions.evaluation import let, with_columns_evaluated_once
from docketry.session import allow_duplicate_json_keys

# Deeper nesting would overflow the parser's stack, so all jobs reject it as invalid.
MAX_DEPTH = 2_500

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": str(MAX_DEPTH),
}
# Randomly generated to prevent accidental or deliberate collisions with input data.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

_WHITESPACE = " \t\r\n"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_TOKEN_PATTERN = rf'[^"\[\]{{}},]++|{_STRING_PATTERN}'
# A regex matches nested brackets only to a fixed depth; deeper text falls back to a token scan.
_PATTERN_DEPTH = 8


def with_parsed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns built with this module's parsers, parsing each once per row."""
    allow_duplicate_json_keys(df.sparkSession)
    return with_columns_evaluated_once(df, **columns)


def parse_object(text: Column, keys: Iterable[str] = ()) -> Column:
    """Extract `keys` into a struct of VARIANTs; null unless `text` is exactly one JSON object."""
    fields = "".join(f"`{key.replace('`', '``')}`: variant, " for key in keys)
    data_type = f"struct<{fields}{_SENTINEL}: string>"
    return _parse(
        text, data_type, {_SENTINEL: _SENTINEL}, lambda sentinel: sentinel[_SENTINEL]
    )


@cache
def parse_array(column: str) -> Column:
    """Return the raw text of each element, or null unless the input is exactly one JSON array."""
    text = col(column)
    # Skipping a value validates it without decoding it. `parts` checks that there is only one.
    is_valid = parse_object(concat(lit('{"":['), text, lit("]}"))).isNotNull()
    return when(
        text.rlike(r"\A\s*\[") & is_valid, parts(text, parse_value(text).isNotNull())
    )


def parse_value(text: Column) -> Column:
    """Parse `text` as a VARIANT; null unless it is exactly one JSON value of any type."""
    return _parse(
        text, "variant", _SENTINEL, lambda sentinel: sentinel.try_cast("string")
    )


def parts(text: Column, is_single_value: Column | bool = True) -> Column:
    """Split a valid array into raw elements, or a valid object into raw `"key": value` members.

    `is_single_value` is evaluated only if the brackets don't balance within `_PATTERN_DEPTH`.
    """
    nested_pattern = "(?!)"
    for _ in range(_PATTERN_DEPTH):
        nested_pattern = rf"[\[{{](?:{_FLAT_TOKEN_PATTERN}|,|{nested_pattern})*+[\]}}]"

    def split(body: Column) -> Column:
        def validate_or_rescan(matches: Column) -> Column:
            is_full_match = octet_length(array_join(matches, ",")) == octet_length(body)
            return when(is_full_match, matches).when(
                lit(is_single_value), _split_top_level(body)
            )

        return let(
            regexp_extract_all(
                body, lit(rf"\G((?:{_FLAT_TOKEN_PATTERN}|{nested_pattern})++),?")
            ),
            validate_or_rescan,
        )

    body = let(
        _trim_whitespace(text),
        lambda trimmed: _trim_whitespace(substring(trimmed, 2, length(trimmed) - 2)),
    )
    return transform(let(body, split), _trim_whitespace)


def key_pattern(*keys: str) -> str:
    """Build a regex matching any of `keys` and the following colon, allowing for JSON escapes."""

    def build_char_pattern(char: str) -> str:
        code_units = char.encode("utf-16-be").hex(" ", 2).split()
        escaped = "".join(rf"\\u(?i:{unit})" for unit in code_units)
        literal = rf"\x{{{ord(char):x}}}"
        return (
            rf"(?:{literal}|{escaped})"
            if char.isalnum()
            else rf"(?:\\?{literal}|{escaped})"
        )

    return (
        '"(?:'
        + "|".join("".join(map(build_char_pattern, key)) for key in keys)
        + r')"\s*+:\s*+'
    )


def written_value(text: Column, pattern: Column | str) -> Column:
    """Return the raw value of the last key matching a `key_pattern` in a valid object."""
    anchored_pattern = concat(lit(r"\A"), lit(pattern))
    members = F.filter(parts(text), lambda member: rlike(member, anchored_pattern))
    return regexp_replace(try_element_at(members, lit(-1)), anchored_pattern, lit(""))


@cache
def items_under(column: str, key: str) -> Column:
    """Return the raw elements of the array at `key` in a valid object, or null if there is none."""
    value = written_value(col(column), key_pattern(key))
    return let(
        value, lambda raw_value: when(raw_value.startswith("["), parts(raw_value))
    )


def value_text(value: Column, text: Column, path: Column) -> Column:
    """Return a string's content, null for JSON null, or the minified raw JSON of any other value.

    `value` is the VARIANT at `path` in the object `text`. `path` is an array of key patterns.
    """
    raw_value = aggregate(path, text, written_value)
    minified = regexp_replace(raw_value, rf"({_STRING_PATTERN})|\s++", "$1")
    return coalesce(
        variants.string(value),
        variants.integer_value(value).cast("string"),
        when(value.isNotNull() & ~is_variant_null(value), minified),
    )


def may_have_key(text: Column, *keys: str) -> Column:
    """Check cheaply for any of the ASCII `keys` at any depth. False positives are possible."""
    is_candidate = text.contains("\\u00")
    for key in keys:
        is_candidate |= text.contains(f'"{key}"')
    return is_candidate & text.rlike(key_pattern(*keys))


def nullify_non_objects(items: Column) -> Column:
    """Replace raw JSON elements that are not objects with null."""
    return transform(items, lambda item: when(item.startswith("{"), item))


def upsert_json_keys(column: str, updates: Mapping[str, Column]) -> Column:
    """Upsert the string values in `updates` into a valid object and return it as a single line.

    The new keys are prepended and existing keys with the same names are removed. All other members
    keep their raw text.
    """
    updates_json = to_json(
        struct(*[column.alias(key) for key, column in updates.items()]),
        {"ignoreNullFields": "false"},
    )

    def prepend_updates(body: Column) -> Column:
        comma = when(body.contains('"'), ",").otherwise("")
        line = concat(
            btrim(updates_json, lit("}")), comma, substr(body, instr(body, "{") + 1)
        )
        # In valid JSON, newlines occur only between tokens, so they are safe to remove.
        has_newline = body.contains("\n") | body.contains("\r")
        return when(has_newline, regexp_replace(line, r"[\r\n]\s*", "")).otherwise(line)

    return let(_drop_keys(column, *updates), prepend_updates)


@cache
def _drop_keys(column: str, *keys: str) -> Column:
    text = col(column)
    remaining_members = F.filter(
        parts(text), lambda member: ~member.rlike(rf"\A{key_pattern(*keys)}")
    )
    filtered_json = concat(lit("{"), array_join(remaining_members, ","), lit("}"))
    return when(may_have_key(text, *keys), filtered_json).otherwise(text)


def _parse(
    text: Column,
    data_type: str,
    sentinel_value: object,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse `text` as `data_type`; null if it is malformed, of another type or multiple values.

    Spark's parser stops after the first value, so it would accept a file with two records and
    silently drop the second. To detect this, the text is parsed as `[text, sentinel_value]`: the
    sentinel is the second element only if the text is exactly one complete value.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f",{json.dumps(sentinel_value)}]}}")
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["fault"].isNull() & (
            get_sentinel(get(parsed[_SENTINEL], 1)) == _SENTINEL
        )
        return when(is_valid, get(parsed[_SENTINEL], 0))

    return let(
        from_json(
            wrapped_json,
            f"{_SENTINEL} array<{data_type}>, fault string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(_WHITESPACE))


def _split_top_level(body: Column) -> Column:
    """Split on commas outside strings and brackets, supporting any nesting depth."""

    def make_state(depth: Column, token_count: Column, ends: Column) -> Column:
        return struct(
            depth.alias("depth"), token_count.alias("seen"), ends.alias("ends")
        )

    def scan_token(acc: Column, token: Column) -> Column:
        depth_delta = ceil(instr(lit("]},,[{"), substring(token, -1, 1)) / 2) - 2
        token_count, ends = acc["seen"] + 1, acc["ends"]
        is_delimiter = (depth_delta == 0) & (acc["depth"] == 0)
        ends = when(is_delimiter, concat(ends, array(token_count))).otherwise(ends)
        return make_state(acc["depth"] + depth_delta, token_count, ends)

    def split_tokens(tokens: Column) -> Column:
        def build_segments(final_state: Column) -> Column:
            def join_segment(end: Column, index: Column) -> Column:
                start = coalesce(get(final_state["ends"], index - 1), lit(0))
                joined = array_join(F.slice(tokens, start + 1, end - start), "")
                return rtrim(joined, lit(","))

            return transform(final_state["ends"], join_segment)

        initial_state = make_state(
            lit(0).cast("long"), lit(0), array().cast("array<int>")
        )
        return aggregate(tokens, initial_state, scan_token, build_segments)

    terminated = concat(body, lit(","))
    return let(
        regexp_extract_all(
            terminated, lit(rf"(?:{_FLAT_TOKEN_PATTERN})*+[\[\]{{}},]"), 0
        ),
        split_tokens,
    )
