"""The JSON validity rule and the payload shape check, decided per text."""

import json

import pytest

from rsvpflow.functions.jsoncheck import classify_json, classify_payload, decode_nested, undeclared_paths


@pytest.mark.parametrize(
    "text, kind",
    [
        ('{"a":1}', "object"),
        (' \t{"a":1}\r\n', "object"),
        ("42", "value"),
        ("[]", "value"),
        ("null", "value"),
        ('"ok"', "value"),
        ("{}", "object"),
        ('{"a":NaN}', "object"),
        ('{"a":-Infinity}', "object"),
        ('{"a":"1","a":"2"}', "object"),
        ("", "blank"),
        ("   ", "blank"),
        ('{"a":1} trailing', "invalid_json"),
        ("{'a':'q'}", "invalid_json"),
        ('﻿{"a":1}', "invalid_json"),
        ('{"a":"x\ty"}', "invalid_json"),
        ('{"group":{', "invalid_json"),
        ("<html>502 Bad Gateway</html>", "invalid_json"),
        ('{"a":1}\n{"b":2}', "invalid_json"),
        (None, None),
    ],
)
def test_classify_json(text, kind):
    assert classify_json(text) == kind


@pytest.mark.parametrize(
    "text, kind",
    [
        ('{"venue":null,"group":{"group_topics":null}}', "object"),
        ('{"venue":"online"}', "wrong_shape"),
        ('{"member":[1]}', "wrong_shape"),
        ('{"group":{"group_topics":"t"}}', "wrong_shape"),
        ('{"group":{"group_topics":[]}}', "object"),
        ("[1]", "not_object"),
        ("", "blank"),
        ("{", "invalid_json"),
    ],
)
def test_classify_payload(text, kind):
    assert classify_payload(text) == kind


def test_undeclared_paths():
    text = (
        '{"source":"app","venue":{"lat":1,"x":2},"group":{"group_topics":[{"urlkey":"a","y":1},{"z":2}],'
        '"rating":5},"event":{"rsvp_limit":10}}'
    )
    assert undeclared_paths(text) == [
        "event.rsvp_limit",
        "group.group_topics[].y",
        "group.group_topics[].z",
        "group.rating",
        "source",
        "venue.x",
    ]
    assert undeclared_paths("[1]") is None
    assert undeclared_paths("{bad") is None
    assert undeclared_paths('{"venue":"online","Response":"yes"}') == ["Response"]


def test_keep_valid_json_in_spark(spark):
    from rsvpflow.operators.validation import encode_messages, feed_line_rejects, keep_valid_json

    lines = spark.createDataFrame(
        [("f", 1, '{"a":1}'), ("f", 2, ""), ("f", 3, "42"), ("f", 4, "junk"), ("f", 5, " "), ("f", 6, None)],
        "path string, line_no bigint, value string",
    )
    kept = sorted(r.line_no for r in keep_valid_json(lines).collect())
    assert kept == [1, 3]
    enc = {r.line_no: bytes(r.value).decode("utf-8") for r in encode_messages(keep_valid_json(lines)).collect()}
    assert enc == {1: '{"a":1}', 3: "42"}
    rej = {r.line_no: r.reason for r in feed_line_rejects(lines).collect()}
    assert rej == {2: "blank", 4: "invalid_json", 5: "blank"}


@pytest.mark.parametrize("text", ["[" * 100_000 + "]" * 100_000, '{"a":' * 30_000 + "1" + "}" * 30_000, "7" * 5_000])
def test_no_limit_of_depth_or_digits(text):
    assert classify_json(text) == ("object" if text[0] == "{" else "value")
    assert classify_json(text + "]") == "invalid_json"


def test_nested_parser_agrees_with_the_standard_one():
    whole = ' {"a" : [1, -2.5e3, {}, [], {"b":null,"a":"x\\n"}], "c":true, "a":[[NaN]] , "":{"d":[ ]}} '
    pieces = [whole[:i] + c + whole[j:] for i in range(len(whole)) for j in (i, i + 1) for c in ("", ",", "]", "}", "{", '"', "1", ":")]
    for text in [whole, "", "1", "1 2", "[1,]", '{"a":1,}', "[", *pieces]:
        try:
            expected = repr(json.loads(text, parse_int=str))
        except ValueError:
            expected = None
        try:
            got = repr(decode_nested(text))
        except ValueError:
            got = None
        assert got == expected, text


def test_columns_follow_the_rules_text_by_text(spark):
    from rsvpflow.functions.jsoncheck import _MARK, json_kind, payload_kind

    texts = [None, "", " \n", "1", "01", "1,2", "1] x", "]", "[", "[]", "{}", "null", "nul", "NaN", '{"a":NaN}', '{"a":1,"a":2}', '{"a":1}}', "{'a':1}"]
    texts += [f'1,"{_MARK}"] x', f'"{_MARK}"', "\ufeff1", '"\t"', '"\\ud800"', "1e999", "9" * 400, "-0", "1.", "[" * 3000 + "]" * 3000, '"a" "b"', "/**/1"]
    texts += [f'{{"{f}":{v}}}' for f in ("venue", "member", "group", "x") for v in ("null", "1", "[]", "{}", '"t"')]
    texts += [f'{{"group":{{"group_topics":{v}}}}}' for v in ("null", "1", "[]", "{}", "[1]")]
    df = spark.createDataFrame([(t,) for t in texts], "t string").repartition(1)
    for r in df.select("t", json_kind("t").alias("j"), payload_kind("t").alias("p")).collect():
        assert (r.j, r.p) == (classify_json(r.t), classify_payload(r.t)), r.t
