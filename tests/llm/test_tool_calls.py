"""Tests for linking, ordering, validating and serializing tool calls. All chat turns are synthetic."""

import json
import random

import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df
from tillscope.llm.tool_arguments import (
    canonical_json,
    parse_arguments,
    find_schema_violations,
)
from tillscope.llm.tool_calls import tool_transcripts

MESSAGE_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
FIND_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1},
        "days": {
            "type": "array",
            "items": {"type": ["integer", "null"], "maximum": 7},
            "maxItems": 3,
        },
        "detail": {"enum": [1, "full"]},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"find": FIND_TOOL_SCHEMA, "any": True}


def call(call_id: str | None, *dependencies: str) -> tuple:
    return (
        call_id,
        "any",
        json.dumps({"from": [{"$result": dependency} for dependency in dependencies]}),
    )


def result(conv_id: int | None, turn: int, call_id: str, text: str = "done") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def collect_transcripts(spark, rows: list[tuple], **options) -> list:
    messages_df = with_conflicting_columns(
        create_df(spark, random.Random(0).sample(rows, len(rows)), MESSAGE_SCHEMA)
    )
    transcripts = (
        tool_transcripts(messages_df, TOOLS, **options)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert all(
        row.transcript == canonical_json(json.loads(row.transcript))
        for row in transcripts
    )
    return transcripts


def summarize_steps(rows: list) -> str:
    """Summarize transcript steps as ``a?`` for call ``a``, ``a!`` for its result, and the text for a message."""
    markers = {"tool_call": "?", "tool_result": "!"}
    steps = [step for row in rows for step in json.loads(row.transcript)]
    return " ".join(
        f"{s['id']}{markers[s['role']]}" if "id" in s else str(s["content"])
        for s in steps
    )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"city": "Ava", "days": [1.0, null], "detail": 1}', []),
        ('{"city": {"$result": "a"}}', []),
        ('{"town": "Ava"}', ["$.city required", "$.town unexpected"]),
        ('{"city": "", "detail": true}', ["$.city minLength", "$.detail enum"]),
        (
            '{"city": "A", "days": [8, 1.5, true]}',
            ["$.days[0] maximum", "$.days[1] type", "$.days[2] type"],
        ),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert (
        list(find_schema_violations(parse_arguments(arguments), FIND_TOOL_SCHEMA))
        == expected
    )


@pytest.mark.parametrize(
    "text",
    ["{", "[1]", '{"a": 1, "a": 2}', '{"a": NaN}', '{"a": 1e999}', '{"a": "\\ud800"}'],
)
def test_arguments_without_a_canonical_form_are_malformed(text):
    assert parse_arguments(text) is None


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        tool_transcripts(
            create_df(spark, [], MESSAGE_SCHEMA),
            {"find": {"properties": {"city": {"oneOf": []}}}},
        )


def test_builds_canonical_transcript(spark):
    calls = [("a", "find", '{ "days": [2e0], "city": "Hill\\u00f3n" }')]
    rows = [
        (1, 0, "user", "Rain?", None, None),
        (1, 1, "assistant", None, calls, None),
        result(1, 2, "a", "dry"),
    ]
    expected = (
        '[{"content":"Rain?","role":"user"},'
        '{"arguments":{"city":"Hillón","days":[2]},"id":"a","name":"find","role":"tool_call"},'
        '{"content":"dry","id":"a","name":"find","role":"tool_result"}]'
    )
    assert collect_transcripts(spark, rows) == [(1, 0, 3, 1, True, [], expected)]


def test_orders_calls_by_dependency_regardless_of_log_order(spark):
    diamond_calls = [
        call("d", "b", "c"),
        call("c", "a"),
        call("b", "a", "z"),
        call("a"),
    ]
    rows = [
        (1, 1, "assistant", "first", [call("z")], None),
        (1, 5, "assistant", "second", diamond_calls, None),
    ]
    rows += [(1, 6, "user", "third", [], None)]
    rows += [
        result(1, turn, call_id) for turn, call_id in zip([9, 0, 5, 8, 7], "abcdz")
    ]
    (actual,) = collect_transcripts(spark, rows)
    assert (
        actual.is_valid
        and summarize_steps([actual])
        == "first z? z! second a? a! c? b? c! b! d? d! third"
    )


def test_reports_each_validation_error_without_dropping_steps(spark):
    cases = [
        ([call("a")], [], ["missing_result"]),
        ([], ["a"], ["orphan_result"]),
        ([call("a")], ["a", "a"], ["repeated_result"]),
        ([call("a"), call("a")], ["a"], ["repeated_id"]),
        ([call(None)], [], ["missing_id"]),
        ([None], [], ["unknown_tool", "missing_id"]),
        ([("a", "find", "{oops")], ["a"], ["malformed_arguments"]),
        ([("a", "find", None)], ["a"], ["invalid_argument $.city required"]),
        ([call("a", "elsewhere")], ["a"], ["unmet_dependency"]),
        ([call("a"), call("b", "a")], ["b"], ["missing_result", "unmet_dependency"]),
        (
            [call("a", "b"), call("b", "a")],
            ["a", "b"],
            ["dependency_cycle", "unmet_dependency", "dependency_cycle"],
        ),
    ]
    rows = [
        (conv_id, 0, "assistant", "text", calls, None)
        for conv_id, (calls, _, _) in enumerate(cases)
    ]
    rows += [
        result(conv_id, turn, call_id)
        for conv_id, case in enumerate(cases)
        for turn, call_id in enumerate(case[1], 1)
    ]
    actual = [
        (row.is_valid, row.n_steps, [entry.problem for entry in row.problems])
        for row in collect_transcripts(spark, rows)
    ]
    assert actual == [
        (False, 1 + len(calls) + len(results), problems)
        for calls, results, problems in cases
    ]


def test_long_conversation_is_sorted_across_tasks_and_split_into_parts(spark):
    rows = [
        (1, turn, "assistant", None, [call(f"c{turn}")], None) for turn in range(150)
    ]
    rows += [
        *(result(1, 999 - turn, f"c{turn}") for turn in range(150)),
        (2, 0, "user", "other", None, None),
    ]
    actual = collect_transcripts(spark, rows, part_steps=128, max_task_steps=50)
    assert [row[:3] for row in actual] == [
        (1, 0, 128),
        (1, 1, 128),
        (1, 2, 44),
        (2, 0, 1),
    ]
    assert (
        summarize_steps(actual)
        == " ".join(f"c{turn}? c{turn}!" for turn in range(150)) + " other"
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_text = (
        "".join(map(chr, range(160))) + '\\u001F \\\x1f "\u2028🙂' + "long " * 500_000
    )
    rows = [(None, None, None, None, None, None), (None, 1, "user", "", None, None)]
    rows += [
        (1, 0, "user", edge_case_text, None, None),
        (1, 0, "user", "tie", None, None),
    ]
    rows += [(None, 2, "assistant", "", [call("a")], None), result(None, 3, "a")]
    null_id_row, tied_turns_row = collect_transcripts(spark, rows * 2)
    assert null_id_row.is_valid and summarize_steps([null_id_row]) == "None  a? a!"
    assert sorted(
        step["content"] for step in json.loads(tied_turns_row.transcript)
    ) == [edge_case_text, "tie"]
    assert collect_transcripts(spark, []) == []
