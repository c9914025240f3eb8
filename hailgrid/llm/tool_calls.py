"""Link, order and validate the tool calls in chat messages, and serialize the messages as canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may contain ``tool_calls``, each with an ``id``, a tool
``name`` and ``arguments`` as a JSON string, or be the result of the call referenced by its ``tool_call_id``. An
argument ``{"$result": "<id>"}``, at any depth, is a placeholder for the result of another call, which must come first.
Its value is not known yet, so it is valid against any schema.

Only built-in Spark functions are used. Joins and aggregations are keyed by call ID or by message, never by
conversation alone, so conversations can be of any length. Messages without tool calls or results are not shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    parse_json,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from hailgrid.llm.json_schema import find_violations
from hailgrid.operators.skew import salted_join
from hailgrid.sources.tables import prevent_filter_pushdown
from hailgrid.workspace import materialize_as_table

ROLES = ("system", "user", "assistant", "tool")

_MESSAGE_KEY = ["conversation", "message"]
_CALL_KEY = ["conversation", "call_id"]
# Matched against canonical JSON, where quotes inside strings are always escaped.
_RESULT_REF_PATTERN = r'\{"\$result":("(?:[^"\\]++|\\.)*+")\}'


def _collect_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _parse_call(call: Column) -> Column:
    """Parse a call's arguments into ``value``, a variant with sorted keys, and its dependency IDs into ``needs``."""
    value = try_parse_json(call["arguments"])
    quoted_ids = coalesce(
        regexp_extract_all(to_json(value), lit(_RESULT_REF_PATTERN)), array()
    )
    dependency_ids = array_distinct(
        transform(quoted_ids, lambda text: parse_json(text).cast("string"))
    )
    fields = (call[name].alias(name) for name in ("id", "name", "arguments"))
    return struct(*fields, value.alias("value"), dependency_ids.alias("needs"))


def _is_placeholder(value: Column) -> Column:
    return to_json(value).rlike(f"^{_RESULT_REF_PATTERN}$")


def _validate_call(call: Column, tools: Mapping[str, Mapping]) -> Column:
    """Validate a parsed call in isolation, returning it with canonical ``arguments`` and its ``problems``."""
    name, value = call["name"], call["value"]
    is_known_tool = coalesce(name.isin(list(tools)), lit(False))
    flags = _collect_flags(
        missing_id=call["id"].isNull(),
        unknown_tool=~is_known_tool,
        malformed_arguments=value.isNull(),
    )
    tool_checks = (
        when(name == tool, find_violations(value, schema, _is_placeholder))
        for tool, schema in tools.items()
    )
    violations = coalesce(*tool_checks, array())
    arguments = to_json(coalesce(value, call["arguments"].cast("variant")))
    fields = (call[field].alias(field) for field in ("id", "name", "needs"))
    return struct(
        *fields,
        arguments.alias("arguments"),
        concat(flags, violations).alias("problems"),
    )


def _sort_topologically(calls: Column) -> Column:
    """Sort calls level by level with Kahn's algorithm, preserving input order within each level.

    Calls that are part of a cycle, or depend on one, are flagged and placed last.
    """

    def make_state(sorted_calls: Column, pending_calls: Column) -> Column:
        return struct(sorted_calls.alias("placed"), pending_calls.alias("waiting"))

    def process_level(acc: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return coalesce(
                arrays_overlap(call["needs"], acc["waiting"]["id"]), lit(False)
            )

        ready_calls = F.filter(acc["waiting"], lambda call: ~is_blocked(call))
        next_state = make_state(
            concat(acc["placed"], ready_calls), F.filter(acc["waiting"], is_blocked)
        )
        return when(size(acc["waiting"]) > 0, next_state).otherwise(acc)

    def finish(acc: Column) -> Column:
        def flag_cycle(call: Column) -> Column:
            return call.withField(
                "problems", array_append(call["problems"], "dependency_cycle")
            )

        return concat(acc["placed"], transform(acc["waiting"], flag_cycle))

    return aggregate(
        calls, make_state(F.slice(calls, 1, 0), calls), process_level, finish
    )


def _resolve_links(messages: DataFrame) -> DataFrame:
    """Resolve call IDs, returning each message's ``link_problems`` and, for a result, the matching ``call``."""
    calls = messages.select(
        *_MESSAGE_KEY, posexplode("calls").alias("position", "call")
    )
    results = messages.filter(col("tool_call_id").isNotNull())

    def select_refs(
        df: DataFrame,
        ref_type: str,
        call_id: Column,
        owner_id: Column,
        *extra_cols: Column,
    ) -> DataFrame:
        return df.select(
            *_MESSAGE_KEY,
            lit(ref_type).alias("use"),
            call_id.alias("call_id"),
            owner_id.alias("owner"),
            *extra_cols,
        )

    call_location = struct(
        "message", (col("position") + 1).alias("step"), "call.name"
    ).alias("place")
    refs = (
        select_refs(
            calls.filter("call.id IS NOT NULL"),
            "call",
            col("call.id"),
            col("call.id"),
            call_location,
        )
        .unionByName(
            select_refs(calls, "need", explode("call.needs"), col("call.id")),
            allowMissingColumns=True,
        )
        .unionByName(
            select_refs(results, "result", col("tool_call_id"), col("tool_call_id")),
            allowMissingColumns=True,
        )
    )
    is_call, is_dependency, is_result = (
        col("use") == ref_type for ref_type in ("call", "need", "result")
    )
    # Aggregate to one row per join key so that the join cannot fan out.
    first_occurrences = refs.groupBy(*_CALL_KEY).agg(
        F.min("place").alias("call"),
        F.min(when(is_result, col("message"))).alias("result"),
    )
    is_unknown = col("call").isNull()
    is_forward_ref = col("call.message") > col("message")
    problems = _collect_flags(
        duplicate_id=is_call & (col("place") != col("call")),
        missing_result=is_call & col("result").isNull(),
        unknown_dependency=is_dependency & is_unknown,
        later_dependency=is_dependency & is_forward_ref,
        orphan_result=is_result & is_unknown,
        duplicate_result=is_result & (col("message") != col("result")),
    )
    joined = salted_join(
        refs, first_occurrences, _CALL_KEY, "inner", strategy="shuffle_hash"
    )
    return joined.groupBy(*_MESSAGE_KEY).agg(
        flatten(collect_set(_prefix_with_call_id(col("owner"), problems))).alias(
            "link_problems"
        ),
        F.min(when(is_result, col("call"))).alias("call"),
    )


def _prefix_with_call_id(call_id: Column, problems: Column) -> Column:
    return transform(problems, lambda problem: concat_ws(" ", call_id, problem))


def _output_columns(
    turn: Column, step: Column, *problems: Column, **extra_fields: Column
) -> list[Column]:
    fields = {"content": coalesce("text", lit("")), "role": col("role"), **extra_fields}
    flags = _collect_flags(
        unknown_role=~coalesce(col("role").isin(*ROLES), lit(False)),
        missing_id=(col("role") == "tool") & col("tool_call_id").isNull(),
    )
    problems = sort_array(array_distinct(concat(flags, *problems)))
    return [
        col("conv_id"),
        turn.alias("turn"),
        step.alias("step"),
        col("turn").alias("source_turn"),
        col("role"),
        to_json(struct(*(fields[name].alias(name) for name in sorted(fields)))).alias(
            "json"
        ),
        problems.alias("problems"),
    ]


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Link tool calls to their results and validate them, returning one row per message.

    The output columns are ``conv_id``, ``turn``, ``step``, ``source_turn``, ``role``, ``json`` and ``problems``.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Sorting by ``turn`` and ``step`` puts a
    conversation in training order: a message's calls are listed in dependency order, and their results directly follow
    the message in the same order. ``json`` is compact, with sorted keys and no null fields; arguments that are not
    valid JSON are kept as a string. ``problems`` is sorted, and empty for a valid message.

    No rows are dropped. Duplicate rows count as one message and get the same output. If several calls or results share
    an ID, the first in turn order is used and the others are flagged. Null text becomes an empty string, a null turn
    sorts first, and messages with a null ``conv_id`` form one conversation.
    """
    messages = messages.select(
        "conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"
    )
    uses_tools = (coalesce(array_size("tool_calls"), lit(0)) > 0) | col(
        "tool_call_id"
    ).isNotNull()
    plain_messages = messages.filter(~uses_tools).select(
        *_output_columns(col("turn"), lit(0))
    )

    tool_messages = messages.filter(uses_tools).withColumns(
        {
            "conversation": struct("conv_id"),
            "message": struct("turn", xxhash64(to_json(struct("*"))).alias("digest")),
            "calls": transform(coalesce("tool_calls", array()), _parse_call),
        }
    )
    validated = prevent_filter_pushdown(tool_messages.drop("tool_calls"))
    validated = prevent_filter_pushdown(
        validated.withColumn(
            "calls", transform("calls", lambda call: _validate_call(call, tools))
        )
    )
    ordered = materialize_as_table(
        validated.withColumn("calls", _sort_topologically(col("calls")))
    )

    def format_call(call: Column) -> Column:
        arguments = parse_json(call["arguments"]).alias("arguments")
        return struct(arguments, call["id"].alias("id"), call["name"].alias("name"))

    linked_messages = salted_join(
        ordered, _resolve_links(ordered), _MESSAGE_KEY
    ).select(
        *_output_columns(
            when(col("call").isNull(), col("turn")).otherwise(col("call.message.turn")),
            coalesce("call.step", lit(0)),
            coalesce("link_problems", array()),
            flatten(
                transform(
                    "calls",
                    lambda call: _prefix_with_call_id(call["id"], call["problems"]),
                )
            ),
            name=col("call.name"),
            tool_call_id=col("tool_call_id"),
            tool_calls=when(size("calls") > 0, transform("calls", format_call)),
        )
    )
    return plain_messages.union(linked_messages)
