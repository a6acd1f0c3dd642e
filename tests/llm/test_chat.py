"""Tests for chat formatting and validation. All conversations, tool calls and results are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import parse_json

from tests.llm.support import table
from tests.support import collect_sorted_rows
from tickloom.llm import queries
from tickloom.llm.chat import TOOL_CALLS_SCHEMA, format_chats
from tickloom.llm.json_schema import find_violations

TURN_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}


def make_tool_call_turn(*calls: tuple, role: str = "assistant") -> tuple:
    return (
        role,
        None,
        [
            (call_id, name, arguments)
            for call_id, arguments, name in ((*call, "add")[:3] for call in calls)
        ],
    )


def answering(call_id: str | None, text: str = "done") -> tuple:
    return "tool", text, None, call_id


CASES = {
    "fine": (
        [
            make_tool_call_turn(("a", '{"x": 1}')),
            answering("a"),
            make_tool_call_turn(("b", '{"x": "${a}"}')),
            answering("b"),
        ],
        [],
    ),
    "unanswered": (
        [make_tool_call_turn(("a", '{"x": 1}'))],
        [(0, "a", "missing_result")],
    ),
    "orphan": (
        [answering("a"), answering(None)],
        [(0, "a", "orphan_result"), (1, None, "orphan_result")],
    ),
    "answered_twice": (
        [make_tool_call_turn(("a", '{"x": 1}')), answering("a"), answering("a")],
        [(2, "a", "repeated_result")],
    ),
    "reused": (
        [make_tool_call_turn(("a", '{"x": 1}'), ("a", '{"x": 2}')), answering("a")],
        [(0, "a", "reused_call_id")],
    ),
    "no_id": (
        [make_tool_call_turn((None, '{"x": 1}'))],
        [(0, None, "missing_call_id")],
    ),
    "unknown_tool": (
        [make_tool_call_turn(("a", "{}", "other")), answering("a")],
        [(0, "a", "unknown_tool")],
    ),
    "cut_off": (
        [make_tool_call_turn(("a", '{"x": ')), answering("a")],
        [(0, "a", "malformed_arguments")],
    ),
    "no_arguments": (
        [make_tool_call_turn(("a", None)), answering("a")],
        [(0, "a", "malformed_arguments")],
    ),
    "wrong_type": (
        [make_tool_call_turn(("a", '{"x": "1"}')), answering("a")],
        [(0, "a", "arguments.x: type")],
    ),
    "by_user": (
        [make_tool_call_turn(("a", '{"x": 1}'), role="user"), answering("a")],
        [(0, None, "call_by_other_role")],
    ),
    "cycle": (
        [
            make_tool_call_turn(
                ("a", '{"x": "${b}"}'), ("b", '{"x": "${a}"}'), ("c", '{"x": 1}')
            ),
            *map(answering, "abc"),
        ],
        [(0, "a", "cycle"), (0, "b", "cycle")],
    ),
    "from_the_future": (
        [
            make_tool_call_turn(("a", '{"x": "${b}"}')),
            answering("a"),
            make_tool_call_turn(("b", '{"x": "${z}"}')),
            answering("b"),
        ],
        [(0, "a", "unresolved_reference"), (2, "b", "unresolved_reference")],
    ),
    "no_references": (
        [
            make_tool_call_turn(
                ("a", r'{"x": 1, "cmd": "echo ${HOME}", "${key}": "say \"${b}\""}')
            ),
            answering("a"),
        ],
        [],
    ),
    "strange_roles": (
        [(None, "?"), ("narrator", "!")],
        [(0, None, "unknown_role"), (1, None, "unknown_role")],
    ),
}


def test_reports_validation_errors_without_dropping_turns(spark):
    rows = [
        (conv_id, turn, *row)
        for conv_id, (turns, _) in enumerate(CASES.values())
        for turn, row in enumerate(turns)
    ]
    records = sorted(format_chats(table(spark, TURN_SCHEMA, rows), TOOLS).collect())
    assert {
        name: (row.n_messages, row.problems, row.valid)
        for name, row in zip(CASES, records, strict=True)
    } == {
        name: (len(turns), problems, not problems)
        for name, (turns, problems) in CASES.items()
    }


def test_orders_calls_by_dependency_and_results_by_call(spark):
    calls = [
        ("sum", '{"x": "${right}", "y": "${left}"}'),
        ("right", '{"x": "${left}"}'),
        ("left", '{ "z": [1.50], "x": 1}'),
    ]
    turns = [
        (" User", 'Add "é"\n'),
        answering("sum", "3"),
        make_tool_call_turn(*calls),
        answering("right"),
        answering("left"),
    ]
    rows = [(1, turn, *row) for turn, row in enumerate(turns)]
    (record,) = format_chats(
        table(spark, TURN_SCHEMA, rows[::-1] + rows), TOOLS
    ).collect()
    messages = json.loads(record.json)["messages"]
    assert record.json == json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert (record.valid, record.n_calls, messages[0]) == (
        True,
        3,
        {"content": 'Add "é"\n', "role": "user"},
    )
    assert [call["id"] for call in messages[1]["tool_calls"]] == [
        "left",
        "right",
        "sum",
    ]
    assert messages[1]["tool_calls"][0]["function"] == {
        "arguments": {"x": 1, "z": [1.5]},
        "name": "add",
    }
    assert [message["tool_call_id"] for message in messages[2:]] == [
        "left",
        "right",
        "sum",
    ]
    assert messages[4] == {
        "content": "3",
        "name": "add",
        "role": "tool",
        "tool_call_id": "sum",
    }


def test_random_call_graphs_match_reference_topological_sort_and_json(spark, tmp_path):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, num_calls in enumerate([*range(1, 25), 300]):
        call_ids = [f"call{i}" for i in range(num_calls)]
        dependencies = {
            call_id: rng.sample(call_ids[:i], min(i, rng.randrange(3)))
            for i, call_id in enumerate(call_ids)
        }
        arguments = {
            call_id: {
                "x": rng.randrange(99),
                "of": [f"${{{dep}}}" for dep in dependencies[call_id]],
            }
            for call_id in call_ids
        }
        input_order, question = rng.sample(call_ids, num_calls), 'Why "é"?\n' * (
            100_000 if num_calls == 300 else 1
        )
        turns = [
            ("user", question),
            make_tool_call_turn(
                *(
                    (call_id, json.dumps(arguments[call_id], indent=1))
                    for call_id in input_order
                )
            ),
        ]
        turns += [
            answering(call_id, f"of {call_id}")
            for call_id in rng.sample(call_ids, num_calls)
        ]
        rows += [(conv_id, turn, *row) for turn, row in enumerate(turns)]

        sorter, expected_order = TopologicalSorter(dependencies), []
        sorter.prepare()
        while ready := sorted(sorter.get_ready(), key=input_order.index):
            expected_order += ready
            sorter.done(*ready)
        calls = [
            dict(
                id=call_id,
                type="function",
                function=dict(name="add", arguments=arguments[call_id]),
            )
            for call_id in expected_order
        ]
        messages = [
            dict(role="user", content=question),
            dict(role="assistant", content="", tool_calls=calls),
        ]
        messages += [
            dict(role="tool", name="add", tool_call_id=call_id, content=f"of {call_id}")
            for call_id in expected_order
        ]
        record = json.dumps(
            {"messages": messages},
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )
        expected.append((conv_id, True, record))

    table(spark, TURN_SCHEMA, rng.sample(rows, len(rows))).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    (tmp_path / "tools.json").write_text(json.dumps(TOOLS))
    result_df = queries.chat_records(
        spark, str(tmp_path), tools=f"{tmp_path}/tools.json"
    )
    assert collect_sorted_rows(result_df, "conv_id", "valid", "json") == expected


def test_preserves_exact_numbers_and_flags_inexact_ones_as_unparsed(spark):
    exact = ["9" * 38, "-0.000123", "1.5e300", "25E-3", "0e9", '"1e400"']
    inexact = ["123456" * 7, "1e400", "-1e-400", "1.234567890123456789012e5"]
    texts = [f'{{"x": 1, "y": [{number}]}}' for number in exact + inexact]
    conversations = [
        [make_tool_call_turn(("a", text)), answering("a")] for text in texts
    ]
    rows = [
        (conv_id, turn, *row)
        for conv_id, turns in enumerate(conversations)
        for turn, row in enumerate(turns)
    ]
    for text, row in zip(
        texts,
        sorted(format_chats(table(spark, TURN_SCHEMA, rows), TOOLS).collect()),
        strict=True,
    ):
        function = json.loads(row.json)["messages"][0]["tool_calls"][0]["function"]
        if row.conv_id < len(exact):
            assert (row.problems, function["arguments"]) == ([], json.loads(text))
        else:
            assert (row.problems, function) == (
                [(0, "a", "inexact_number")],
                dict(name="add", unparsed_arguments=text),
            )


def test_long_conversation_produces_single_record(spark):
    turns_df = spark.range(2500).selectExpr(
        "1 AS conv_id", "id * 6 AS turn", "'user' AS role", "string(id) AS text"
    )
    (record,) = format_chats(turns_df, {}).collect()
    assert [
        message["content"] for message in json.loads(record.json)["messages"]
    ] == list(map(str, range(2500)))


def test_splits_oversized_conversation_into_flagged_parts_without_data_loss(spark):
    rows = [(1, turn, "user", f"{turn:1000d}") for turn in range(-20, 80)] + [
        (2, 0, "user", "hi")
    ]
    *parts, small_record = sorted(
        format_chats(
            table(spark, TURN_SCHEMA, rows), {}, max_record_bytes=30_000
        ).collect()
    )
    messages = [
        message for row in parts for message in json.loads(row.json)["messages"]
    ]
    assert [int(message["content"]) for message in messages] == list(range(-20, 80))
    assert [row.problems for row in parts] == [
        [(turn, None, "too_large_for_a_row")] for turn in (-20, 5, 30, 55)
    ]
    assert small_record.valid and max(len(row.json) for row in parts) < 30_000


def test_splits_by_turn_count_and_isolates_rows_with_null_or_conflicting_keys(spark):
    rows = [(1, turn, "user", "hi") for turn in range(25)]
    rows += [
        (2, 0, "user", "one"),
        (2, 0, "user", "other"),
        (2, None, "user", None),
        (None, 0, "user", "lost"),
    ]
    turns_df = table(
        spark,
        "conv_id long, turn long, role string, text string, version int, aside int",
        rows,
    )
    assert collect_sorted_rows(
        format_chats(turns_df, {}, turns_per_record=10),
        "conv_id",
        "part",
        "n_messages",
        "valid",
    ) == [
        (None, None, 1, False),
        (1, 0, 10, True),
        (1, 1, 10, True),
        (1, 2, 5, True),
        (2, None, 1, False),
        (2, None, 1, False),
        (2, 0, 1, True),
    ]
    assert format_chats(turns_df.limit(0), TOOLS).isEmpty()


def test_validates_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["name"],
        "additionalProperties": False,
        "properties": {
            "name": {"type": ["string", "null"], "minLength": 2, "pattern": "^[a-z]"},
            "days": {"type": "integer", "minimum": 1, "maximum": 7},
            "unit": {"enum": ["c", 1, None]},
            "tags": {
                "type": "array",
                "maxItems": 2,
                "items": {"additionalProperties": {"type": "boolean"}},
            },
        },
    }
    cases = {
        '{"name": null, "days": 7.0, "unit": null, "tags": [{"a": true}, 5]}': [],
        '{"days": 1.5, "unit": "1"}': [
            "$.name: required",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"name": "A", "days": 8}': [
            "$.name: pattern",
            "$.name: minLength",
            "$.days: maximum",
        ],
        '{"name": "ab", "days": null, "Days": 1}': [
            "$.days: type",
            "$.Days: not allowed",
        ],
        '{"name": 5, "tags": [{"a": 1}, {"b": 2}, {}]}': [
            "$.name: type",
            "$.tags: maxItems",
            "$.tags[].*: type",
        ],
        "[]": ["$: type"],
    }
    violations_df = table(spark, "text string", zip(cases)).select(
        "text", find_violations(parse_json("text"), schema)
    )
    assert dict(violations_df.collect()) == cases
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(parse_json("text"), {"properties": {"a": {"oneOf": []}}})
