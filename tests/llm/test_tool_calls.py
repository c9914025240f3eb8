"""Tests for tool call linking and JSON Schema validation. All messages and tools are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import array_sort, col, parse_json
from pyspark.sql.types import ArrayType

from hailgrid.llm.json_schema import find_violations
from hailgrid.llm.tool_calls import link_tool_calls
from hailgrid.schemas import INT, LONG, STRING, make_schema
from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from tests.support import make_df, collect_sorted

TOOL_CALLS_TYPE = ArrayType(make_schema(id=STRING, name=STRING, arguments=STRING))
MESSAGE_SCHEMA = make_schema(
    conv_id=LONG,
    turn=LONG,
    role=STRING,
    text=STRING,
    tool_calls=TOOL_CALLS_TYPE,
    tool_call_id=STRING,
)
BOOKING_JSON_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "nights": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 30},
        "board": {"enum": ["half", "full", 0]},
        "guests": {
            "type": "array",
            "maxItems": 2,
            "items": {"additionalProperties": {"type": "boolean"}},
        },
    },
}
TOOLS = {"book": BOOKING_JSON_SCHEMA, "any": {}}


def assistant_message(turn, *calls, conv=1):
    return conv, turn, "assistant", None, list(calls), None


def make_tool_call(call_id, *dependencies):
    return (
        call_id,
        "any",
        json.dumps({"inputs": [{"$result": dep_id} for dep_id in dependencies]}),
    )


def tool_result_message(turn, call_id, conv=1):
    return conv, turn, "tool", "done", None, call_id


def collect_linked_calls(spark, rows, *columns):
    return collect_sorted(
        link_tool_calls(
            with_conflicting_columns(make_df(spark, rows, MESSAGE_SCHEMA)), TOOLS
        ),
        *columns,
    )


def collect_schema_violations(spark, schema, json_strings):
    violations = array_sort(find_violations(parse_json("value"), schema))
    return dict(
        collect_sorted(
            make_df(
                spark, enumerate(json_strings), make_schema(row=INT, value=STRING)
            ).select("value", violations)
        )
    )


def test_schema_validation_reports_each_violation(spark):
    cases = {
        '{"city": "Oslo", "nights": 2.0, "board": 0, "guests": [{"adult": true}]}': [],
        '{"city": "Oslo", "nights": null}': [],
        "[]": ["$: type"],
        '{"pets": 1}': ["$.city: required", "$: additionalProperties"],
        '{"city": 12}': ["$.city: type"],
        '{"city": null}': ["$.city: type"],
        '{"city": "é"}': ["$.city: minLength", "$.city: pattern"],
        '{"city": "Oslo", "nights": "3", "board": "0"}': [
            "$.board: enum",
            "$.nights: type",
        ],
        '{"city": "Oslo", "nights": 0.5}': ["$.nights: minimum", "$.nights: type"],
        '{"city": "Oslo", "nights": 30}': ["$.nights: exclusiveMaximum"],
        '{"city": "Oslo", "guests": [{"a": 1}, {"b": 2}, 3]}': [
            "$.guests: maxItems",
            "$.guests[*].*: type",
        ],
    }
    assert collect_schema_violations(spark, BOOKING_JSON_SCHEMA, cases) == cases


def test_schema_validation_supports_refs_and_composition(spark):
    order_schema = {
        "$defs": {"price/unit": {"type": "number", "multipleOf": 0.01}},
        "properties": {
            "price": {"$ref": "#/$defs/price~1unit", "minimum": 0},
            "tip": {"anyOf": [{"$ref": "#/$defs/price~1unit"}, {"type": "null"}]},
            "size": {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]},
            "tags": {
                "allOf": [{"uniqueItems": True}, {"items": {"not": {"const": ""}}}]
            },
            "pair": {"prefixItems": [{"type": "string"}, True], "items": False},
        },
        "maxProperties": 5,
        "if": {"required": ["tip"]},
        "then": {"required": ["price"]},
        "else": {"minProperties": 1},
    }
    cases = {
        '{"price": 19.99, "tip": null, "size": 4, "tags": ["1", 1, null], "pair": ["a", 1]}': [],
        '{"pair": []}': [],
        "{}": ["$: minProperties"],
        '{"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1}': ["$: maxProperties"],
        '{"price": -0.005}': ["$.price: minimum", "$.price: multipleOf"],
        '{"tip": "1"}': ["$.price: required", "$.tip: anyOf"],
        '{"size": 6}': ["$.size: oneOf"],
        '{"size": 5}': ["$.size: oneOf"],
        '{"tags": [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}, ""]}': [
            "$.tags: uniqueItems",
            "$.tags[*]: not",
        ],
        '{"pair": [null, 1, null]}': ["$.pair[*]: not", "$.pair[0]: type"],
    }
    assert collect_schema_violations(spark, order_schema, cases) == cases


@pytest.mark.parametrize(
    ("rule", "complaint"),
    [
        ({"contains": {}}, r"\$\.a: contains"),
        ({"$ref": "#"}, "recursive"),
        ({"$ref": "other.json#/a"}, "own schema"),
        ({"$ref": "#/$defs/absent"}, "nothing"),
    ],
)
def test_rejects_unsupported_schemas(spark, rule, complaint):
    with pytest.raises(ValueError, match=complaint):
        find_violations(col("value"), {"properties": {"a": rule}})


def test_result_reference_is_valid_for_any_argument(spark):
    dependent_call = (
        "b",
        "book",
        '{"city": {"$result": "a"}, "nights": {"$result": "a", "plus": 1}}',
    )
    rows = [
        assistant_message(0, dependent_call, make_tool_call("a")),
        tool_result_message(1, "a"),
        tool_result_message(2, "b"),
    ]
    assert collect_linked_calls(spark, rows, "source_turn", "problems") == [
        (0, ["b $.nights: type"]),
        (1, []),
        (2, []),
    ]


def test_json_is_canonical_regardless_of_argument_formatting(spark):
    json_variants = [
        '{"b": [1.0, {"z": null, "é": "\\u00e9\\n"}], "a": 1}',
        '{"a":1,\n"b":[1,{"é":"é\\n","z":null}]}',
    ]
    rows = [
        assistant_message(0, ("c", "any", text), conv=conv)
        for conv, text in enumerate(json_variants)
    ]
    expected_call = {
        "arguments": {"a": 1, "b": [1, {"z": None, "é": "é\n"}]},
        "id": "c",
        "name": "any",
    }
    message = {"role": "assistant", "content": "", "tool_calls": [expected_call]}
    expected = json.dumps(
        message, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert collect_linked_calls(spark, rows, "json") == [(expected,)] * 2


def test_calls_and_results_are_topologically_sorted(spark):
    rng, rows, dependencies = random.Random(0), [], {}
    for conv in range(30):
        ids = [f'call "{i}"' for i in range(rng.randint(1, 9))]
        dependencies[conv] = {
            call_id: rng.sample(ids[:i], min(i, rng.randint(0, 2)))
            for i, call_id in enumerate(ids)
        }
        rng.shuffle(ids)
        rows.append(
            assistant_message(
                5,
                *(
                    make_tool_call(call_id, *dependencies[conv][call_id])
                    for call_id in ids
                ),
                conv=conv,
            )
        )
        rows += [
            tool_result_message(6 + i, call_id, conv) for i, call_id in enumerate(ids)
        ]
    result = collect_linked_calls(
        spark, rows, "conv_id", "turn", "step", "json", "problems"
    )
    assert all(turn == 5 and not problems for _, turn, _, _, problems in result)
    for conv, deps_by_call in dependencies.items():
        request, *replies = (json.loads(row[3]) for row in result if row[0] == conv)
        order = [call["id"] for call in request["tool_calls"]]
        assert (
            sorted(order) == sorted(deps_by_call)
            and [reply["tool_call_id"] for reply in replies] == order
        )
        assert all(
            order.index(dep_id) < order.index(call_id)
            for call_id in order
            for dep_id in deps_by_call[call_id]
        )


def test_flags_all_errors_without_dropping_messages(spark):
    cases = [
        (
            assistant_message(
                0,
                make_tool_call("a", "b"),
                make_tool_call("b", "a"),
                make_tool_call("c"),
            ),
            ["a dependency_cycle", "b dependency_cycle"],
        ),
        (
            assistant_message(1, make_tool_call("d", "c", "e", "nowhere")),
            ["d later_dependency", "d missing_result", "d unknown_dependency"],
        ),
        (
            assistant_message(2, ("e", "fly", "{"), make_tool_call("c")),
            ["c duplicate_id", "e malformed_arguments", "e unknown_tool"],
        ),
        (assistant_message(3, ("f", "book", "{}")), ["f $.city: required"]),
        (
            assistant_message(4, None),
            ["malformed_arguments", "missing_id", "unknown_tool"],
        ),
        *(
            (tool_result_message(10 + i, call_id), [])
            for i, call_id in enumerate("abcef")
        ),
        (tool_result_message(20, "a"), ["a duplicate_result"]),
        (tool_result_message(21, "a", conv=2), ["a orphan_result"]),
        (tool_result_message(22, None), ["missing_id"]),
        ((1, 23, None, "hm", [], None), ["unknown_role"]),
    ]
    rows = [row for row, _ in cases]
    assert collect_linked_calls(spark, rows, "source_turn", "problems") == [
        (row[1], problems) for row, problems in cases
    ]


def test_handles_duplicate_rows_null_keys_and_long_text(spark):
    user_message = (None, None, "user", "é" * 300_000, None, None)
    rows = [
        user_message,
        *[
            assistant_message(None, make_tool_call("a"), conv=None),
            tool_result_message(3, "a", conv=None),
        ]
        * 2,
    ]
    result = collect_linked_calls(
        spark, rows, "step", "role", "turn", "problems", "json"
    )
    expected = (
        [(0, "assistant", None, [])] * 2
        + [(0, "user", None, [])]
        + [(1, "tool", None, [])] * 2
    )
    assert [row[:4] for row in result] == expected
    assert json.loads(result[2][4]) == {"content": user_message[3], "role": "user"}


def test_reused_call_id_does_not_cause_join_fanout(spark):
    rows = [
        row
        for turn in range(0, 2000, 2)
        for row in (
            assistant_message(turn, make_tool_call("same")),
            tool_result_message(turn + 1, "same"),
        )
    ]
    assert [
        bool(problems) for (problems,) in collect_linked_calls(spark, rows, "problems")
    ] == [False] * 2 + [True] * 1998


def test_skewed_duplicate_messages_are_spread_across_partitions(spark):
    messages_df = make_df(
        spark,
        [
            assistant_message(0, make_tool_call("a")),
            *[tool_result_message(1, "a")] * 2000,
        ],
        MESSAGE_SCHEMA,
    ).repartition(16)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        results = (
            link_tool_calls(messages_df, TOOLS)
            .selectExpr("step", "problems", "spark_partition_id()")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row[:2] for row in results) == [(0, [])] + [(1, [])] * 2000
    assert len({partition_id for step, _, partition_id in results if step}) > 3


def test_plan_uses_hash_join_and_no_python_udfs(spark):
    plan = get_physical_plan(
        link_tool_calls(
            make_df(spark, [assistant_message(0, make_tool_call("a"))], MESSAGE_SCHEMA),
            TOOLS,
        )
    )
    assert "ShuffledHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert link_tool_calls(make_df(spark, [], MESSAGE_SCHEMA), {}).collect() == []
