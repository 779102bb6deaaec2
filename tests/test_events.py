"""Tests for parsing raw archive lines. All inputs, including the corrupted ones, are synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, unix_seconds

from starwake import schemas
from starwake.functions.dates import parse_event_time
from starwake.operators.events import (
    faulty_lines,
    kept_events,
    line_counts,
    event_type_distribution,
)
from starwake.rules import INGESTED_EVENT_TYPES
from starwake.session import create_small_dataframe
from tests.support import day, make_event_line, get_physical_plan, tuples

VALID_LINE = make_event_line()

EXPECTED_PARSE_STATUSES = {
    VALID_LINE: "kept",
    f" \t{VALID_LINE} ": "kept",
    make_event_line(kind="CreateEvent"): "kept",
    make_event_line(repo=None, name=None, actor=None, time=None): "kept",
    make_event_line(repo=2**63 - 1, actor=-(2**63)): "kept",
    make_event_line(time="unknown"): "kept",
    make_event_line(name="1e5", time="true"): "kept",
    make_event_line(name='{"full": "a/b"}', time=""): "kept",
    '{"type":"DeleteEvent",' + VALID_LINE[1:]: "kept",
    '{"repo":5,' + VALID_LINE[1:]: "kept",
    VALID_LINE.replace('"repo": {', '"repo": {"id": "text", '): "kept",
    VALID_LINE.replace('"type"', '"\\u0074ype"'): "kept",
    VALID_LINE[:-1]
    + ',"payload":{"type":5,"repo":null,"a":1,"a":2,"text":"'
    + "x" * 70_000
    + '"}}': "kept",
    "": "ignored",
    make_event_line(kind="watchevent"): "ignored",
    make_event_line(kind="WatchEvent "): "ignored",
    '{"type":"DeleteEvent","repo":5}': "ignored",
    VALID_LINE[:-1] + ',"type":"DeleteEvent"}': "ignored",
    "  ": "not_object",
    "null": "not_object",
    "17": "not_object",
    '"text"': "not_object",
    f"[{VALID_LINE}]": "not_object",
    VALID_LINE[:-1]: "not_object",
    VALID_LINE + " x": "not_object",
    VALID_LINE + VALID_LINE: "not_object",
    f"{VALID_LINE},{VALID_LINE}": "not_object",
    VALID_LINE + "]}": "not_object",
    VALID_LINE + '],"more":[1': "not_object",
    VALID_LINE.replace('"', "'"): "not_object",
    VALID_LINE[:-1] + ",}": "not_object",
    VALID_LINE[:-1] + ',"payload":{"n":NaN}}': "not_object",
    VALID_LINE[:-1] + ',"payload":{"n":01}}': "not_object",
    VALID_LINE[:-1] + ',"payload":"\\q"}': "not_object",
    VALID_LINE[:-1] + ',"payload":"raw\ttab"}': "not_object",
    "{}": "no_type",
    make_event_line(kind=None): "no_type",
    make_event_line(kind=["WatchEvent"]): "no_type",
    f'{{"payload":{VALID_LINE}}}': "no_type",
    VALID_LINE.replace('"name"', '"title"'): "missing_key",
    VALID_LINE.replace('"created_at"', '"Created_at"'): "missing_key",
    VALID_LINE[:-1] + ',"repo":null}': "missing_key",
    VALID_LINE[:-1] + ',"actor":[{"id":1}]}': "missing_key",
    VALID_LINE[:-1]
    + ',"repo":'
    + json.dumps('{"id":1,"name":"a/b"}')
    + "}": "missing_key",
    '{"type":"PushEvent","repo":{"id":"text"}}': "missing_key",
    make_event_line(repo="12"): "wrong_type",
    make_event_line(repo=1.0): "wrong_type",
    make_event_line(actor=2**63): "wrong_type",
    make_event_line(actor=True): "wrong_type",
    make_event_line(repo=""): "wrong_type",
    make_event_line(name=5): "wrong_type",
    make_event_line(name=-1.5e-30): "wrong_type",
    make_event_line(name=False): "wrong_type",
    make_event_line(name=[]): "wrong_type",
    make_event_line(name={"full": "a/b"}): "wrong_type",
    make_event_line(time=1767225600): "wrong_type",
}


def make_archive_lines_df(spark, lines):
    return create_small_dataframe(
        spark,
        [(line_id, day(1), 3, line) for line_id, line in enumerate(lines)],
        schemas.ARCHIVE_LINES,
    )


def get_parse_statuses(spark, lines):
    lines_df = make_archive_lines_df(spark, lines)
    invalid_statuses = dict(tuples(faulty_lines(lines_df), "line_id", "reason"))
    valid_statuses = {
        line_id: "kept" for (line_id,) in tuples(kept_events(lines_df), "event_seq")
    }
    assert not invalid_statuses.keys() & valid_statuses.keys()
    return {
        line: (invalid_statuses | valid_statuses).get(line_id, "ignored")
        for line_id, line in enumerate(lines)
    }


def get_reference_parse_status(line):
    def reject_constant(constant):
        raise ValueError(constant)

    if not line:
        return "ignored"
    try:
        event = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "not_object"
    if not isinstance(event, dict):
        return "not_object"
    if not isinstance(event.get("type"), str):
        return "no_type"
    if event["type"] not in INGESTED_EVENT_TYPES:
        return "ignored"
    try:
        ids = (event["repo"]["id"], event["actor"]["id"])
        strings = (event["repo"]["name"], event["created_at"])
    except (KeyError, TypeError):
        return "missing_key"
    has_valid_ids = all(
        value is None or (type(value) is int and -(2**63) <= value < 2**63)
        for value in ids
    )
    return (
        "kept"
        if has_valid_ids
        and all(value is None or isinstance(value, str) for value in strings)
        else "wrong_type"
    )


def test_lines_get_expected_parse_status(spark):
    assert (
        get_parse_statuses(spark, list(EXPECTED_PARSE_STATUSES))
        == EXPECTED_PARSE_STATUSES
    )


def test_handles_duplicate_keys_deep_nesting_and_long_numbers_in_default_session(spark):
    nested_array = "[" * 1400 + "]" * 1400
    long_number = "9" * 1200
    variant_parse_line = make_event_line(actor=None)
    expected = {
        '{"actor":5,'
        + VALID_LINE[1:].replace('"repo": {', '"repo": {"id": 9, '): "kept",
        '{"type":"PushEvent","repo":{"id":1,"id":2},"actor":5}': "missing_key",
        '{"type":"DeleteEvent","repo":{"id":1,"id":2},"actor":5}': "ignored",
        VALID_LINE.replace('"owner/name"', '{"a":1,"a":2}'): "wrong_type",
        VALID_LINE.replace('"owner/name"', nested_array): "wrong_type",
        VALID_LINE.replace(
            '"WatchEvent"', '{"a":' * 1400 + "1" + "}" * 1400
        ): "no_type",
        VALID_LINE.replace('"owner/name"', nested_array)[:-1]
        + ',"actor":5}': "not_object",
        VALID_LINE.replace('"owner/name"', nested_array[1100:-1100])[:-1]
        + ',"actor":5}': "missing_key",
        VALID_LINE.replace('"owner/name"', long_number): "wrong_type",
        VALID_LINE[:-1] + f',"payload":{"[" * 100_000}{"]" * 100_000}}}': "kept",
        **{
            line[:-1] + f',"payload":{payload}}}': "kept"
            for line in (VALID_LINE, variant_parse_line)
            for payload in (nested_array, long_number)
        },
    }
    assert list(
        get_parse_statuses(spark.newSession(), list(expected)).values()
    ) == list(expected.values())


def test_parse_status_of_fuzzed_lines_matches_python_reference(spark):
    rng, fuzzed_lines = random.Random(5), set()
    seed_lines = [line for line in EXPECTED_PARSE_STATUSES if 20 < len(line) < 1000]
    tokens = [
        *'{}[]",:\\ \t-.e01',
        "null",
        "true",
        '"id":',
        '"repo":',
        '"x":1,',
        "{}",
        "",
    ]
    while len(fuzzed_lines) < 6000:
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset] + rng.choice(tokens) + line[offset + rng.randint(0, 2) :]
            )
        fuzzed_lines.add(line)
    actual = get_parse_statuses(spark, sorted(fuzzed_lines))
    assert {
        line: status
        for line, status in actual.items()
        if status != get_reference_parse_status(line)
    } == {}


def test_valid_events_are_flattened_decoded_and_use_archive_date(spark):
    line = make_event_line(
        repo=2**40, name='Ünï/"quo\\ted" ', actor=None, time="2020-02-29T23:30:00-01:00"
    )
    events_df = kept_events(make_archive_lines_df(spark, [line, line])).withColumn(
        "created_at", unix_seconds("created_at")
    )
    epoch_seconds = datetime.fromisoformat("2020-03-01T00:30:00Z").timestamp()
    assert tuples(events_df) == [
        ("WatchEvent", 2**40, 'Ünï/"quo\\ted" ', None, epoch_seconds, day(1), 3, n)
        for n in (0, 1)
    ]


def test_parse_event_time_accepts_only_valid_timestamps(spark):
    valid = [
        "2026-01-01T00:00:00Z",
        "2026-03-08T02:30:00Z",
        "1969-12-31T23:59:59+05:45",
        "2026-01-01T00:00:00-23:00",
    ]
    invalid = [
        "",
        "2026-02-30T00:00:00Z",
        "2026-01-01T24:00:00Z",
        "2026-01-01T00:00:60Z",
        "2026-01-01 00:00:00Z",
        "2026-01-01T00:00:00",
        "2026-01-01T00:00:00.5Z",
        "2026-01-01T00:00:00+0100",
        "2026-01-01T00:00:00Z\n",
        "0000-01-01T00:00:00Z",
    ]
    input_df = create_small_dataframe(
        spark, [(text,) for text in valid + invalid], "text string"
    )
    parsed = dict(
        input_df.select("text", unix_seconds(parse_event_time(col("text")))).collect()
    )
    assert parsed == {
        text: datetime.fromisoformat(text).timestamp() for text in valid
    } | dict.fromkeys(invalid)


def test_event_type_distribution_counts_any_object_with_string_type(spark):
    lines = [
        VALID_LINE,
        VALID_LINE,
        '{"type":"Ünknown","repo":5}',
        '{"type":5}',
        "junk",
        '{"type":"WatchEvent"}',
    ]
    assert tuples(
        event_type_distribution(make_archive_lines_df(spark, lines)).drop(
            "archive_date"
        )
    ) == [
        ("WatchEvent", True, 3, 2 * len(VALID_LINE) + 21, 0.75),
        ("Ünknown", False, 1, 28, 0.25),
    ]


@pytest.mark.parametrize("operator", [kept_events, faulty_lines, line_counts])
def test_parsing_is_not_inlined_into_filters_and_uses_no_python_udfs(spark, operator):
    plan = get_physical_plan(
        operator(make_archive_lines_df(spark, [VALID_LINE]).repartition(2).checkpoint())
    )
    variant_parse_node, initial_parse_node = (
        node.lstrip(" +-") for node in plan.splitlines() if "from_json" in node
    )
    assert (
        initial_parse_node.startswith("Project") and "Variant" not in initial_parse_node
    )
    assert (
        variant_parse_node.startswith("Project")
        and "CASE WHEN isnull(plain" in variant_parse_node
    )
    assert "Python" not in plan
