"""Edge-case tests for column expressions. All inputs, including malformed ones, are synthetic."""

import json
import math
import sys
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

from pyspark.sql.functions import col, size

from moodwire.functions import clock, display, payloads, scores, text
from tests.frames import evaluate


def check(spark, column_fn, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn(col("x")), list(cases), data_type)))
        == cases
    )


def test_tokens_split_only_on_ascii_whitespace(spark):
    cases = {" a\tb\x0bc\r\n": ["a", "b", "c"], "a\u00a0b\x1cc": ["a\u00a0b\x1cc"]}
    check(spark, text.tokens, cases | {"": [], None: []})


def test_words_are_lowercased_letter_sequences(spark):
    cases = {
        "Don't GO2süß": ["don", "t", "go", "süß"],
        "e\u0301a 日本": ["e", "a", "日本"],
        None: [],
    }
    check(spark, text.words, cases)


def test_is_blank_matches_python_strip(spark):
    whitespace = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    ]
    texts = [
        *whitespace,
        "".join(whitespace),
        "",
        "\u200b",
        "\u180e",
        "\ufeff",
        "\x00",
        " x\n",
    ]
    check(
        spark, text.is_blank, {None: True} | {line: not line.strip() for line in texts}
    )


def test_addressed_name_requires_leading_mention(spark):
    cases = {
        "@Éva_9, hi": "éva_9",
        " @ann": None,
        "@ ann": None,
        "x\n@ann": None,
        None: None,
    }
    check(spark, text.addressed_name, cases)


def test_loose_tokens_lowercase_ascii_and_strip_trailing_punctuation(spark):
    check(spark, text.loose_tokens, {"Wave?! ÉTÉ. ... .a.b,": ["wave", "ÉtÉ", ".a.b"]})


def test_parse_json_requires_single_well_formed_object(spark):
    invalid = [
        None,
        "",
        "null",
        "7",
        '[{"a":"x"}]',
        '{"a":"x"',
        "{'a':'x'}",
        '{"a":"x","b":NaN}',
    ]
    invalid += ['{"a":"x"} thanks', '{"a":"x"},{"a":"y"}', '{"a":"x"}]', '{"a":"x",}']
    cases = dict.fromkeys(invalid) | {
        " {} ": {"a": None, "b": None},
        '{"b":"true","a":404}': {"a": "404", "b": None},
        '{"b":{"a":"inner"},"A":"x"}': {"a": None, "b": None},
        '{"a":"x","a":"\\u00e9","b":true}': {"a": "é", "b": True},
    }
    check(
        spark, lambda x: payloads.parse_json(x, "struct<a: string, b: boolean>"), cases
    )


def test_parse_json_accepts_same_mutated_payloads_as_python(spark):
    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    valid_json = '{"a":"x\\n","c":[1,{"d":"e"}],"b":true,"s":{"t":"u"},"z":-1.5}'
    truncated = [valid_json[:position] for position in range(len(valid_json))]
    mutated = [
        valid_json[:position] + char + valid_json[position + skip :]
        for position in range(len(valid_json) + 1)
        for char in ["", *'{}[],:"\\ 0x\t']
        for skip in (0, 1)
    ]
    schema = "struct<a: string, b: boolean, s: struct<t: string>>"
    cases = {payload: is_json_object(payload) for payload in truncated + mutated}
    check(spark, lambda x: payloads.parse_json(x, schema).isNotNull(), cases)


def test_json_strings_returns_distinct_non_empty_strings(spark):
    cases = {
        '["a", 7, null, "", ["b"], "a"]': ["a"],
        "[]": [],
        '["a"': None,
        '{"a": 1}': None,
    }
    check(spark, payloads.json_strings, cases)


def test_field_types_use_last_occurrence_of_duplicate_key(spark):
    payload = (
        r'{"a":1,"q\"":"true","a":[{"z":1,"z":2}],"n":null,"s":"","f":false,"x":-2e3}'
    )
    [fields] = evaluate(
        spark, payloads.shape_fields(payloads.object_shape(col("x"))), [payload]
    )
    assert [tuple(field.values()) for field in fields] == [
        ('q"', "string"),
        ("a", "array"),
        ("n", "null"),
        ("s", "string"),
        ("f", "boolean"),
        ("x", "number"),
    ]


def test_object_shape_handles_very_long_escaped_string(spark):
    payload = '{"content":"' + r"a\"\\" * 200_000 + '"}'
    assert evaluate(spark, size(payloads.object_shape(col("x"))), [payload]) == [1]


def test_parse_wire_time_requires_strict_day_first_format(spark):
    invalid = ["2-03-2024 18:05:09", "30-02-2024 18:05:09", "02-03-2024 24:00:00"]
    invalid += ["02-03-24 18:05:09", "2024-03-02 18:05:09"]
    invalid += [
        "02-03-2024 18:05:60",
        "02-03-2024 18:05:09\n",
        "02-03-0000 18:05:09",
        None,
    ]
    valid = {"10-03-2024 02:30:09": datetime(2024, 3, 10, 2, 30, 9, tzinfo=UTC)}
    check(spark, clock.parse_wire_time, dict.fromkeys(invalid) | valid)


def test_parse_iso_time_defaults_to_utc_without_offset(spark):
    noon = datetime(2024, 3, 2, 12, tzinfo=UTC)
    valid = [
        "2024-03-02T12:00:00.000Z",
        "2024-03-02T13:00:00+01:00",
        "2024-03-02T12:00:00",
    ]
    invalid = ["2024", "now", "2024-13-02T12:00:00Z", "1709380800"]
    check(
        spark, clock.parse_iso_time, dict.fromkeys(valid, noon) | dict.fromkeys(invalid)
    )


def test_buckets_are_half_open_on_both_sides_of_the_epoch(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    tick = timedelta.resolution
    width = timedelta(seconds=30)
    cases = {epoch - tick: epoch - width, epoch: epoch, epoch + width - tick: epoch}
    check(spark, lambda x: clock.bucket_start(x, width), cases, "timestamp")


def test_decimal_number_parses_only_decimal_strings(spark):
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1f", "0x1p-1", "1,5", "", "-", "1\n", None]
    )
    check(
        spark, scores.decimal_number, invalid | {" -.5 ": -0.5, "5E-1": 0.5, "+1.": 1.0}
    )


def test_sentiment_color_uses_double_arithmetic_without_clamping(spark):
    def compute_expected_color(score):
        if score < 0:
            return f"rgb(255,{math.floor(255 * (score + 1) + 0.5)},0)"
        return f"rgb({math.floor(255 * (1 - score) + 0.5)},255,0)"

    cases = {None: None} | {
        step / 100: compute_expected_color(step / 100) for step in range(-300, 301)
    }
    assert (cases[-0.9], cases[0.1]) == ("rgb(255,25,0)", "rgb(230,255,0)")
    check(spark, display.sentiment_color, cases, "double")


def test_icon_escapes_labels_as_uri_components(spark):
    labels = ["happy", "".join(map(chr, range(32, 127))), "déçu \U0001f600", "%21+", ""]
    paths = {
        label: "/static/images/" + quote(label, safe="!*'()") + ".png"
        for label in labels
    }
    check(spark, display.emotion_icon, paths | {None: None})
