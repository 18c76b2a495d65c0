"""Convert chat logs with tool calls into canonical JSON transcripts in which each result follows its call.

A log has one row per message, with ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (structs of ``id``,
``name`` and JSON ``arguments``) and, for tool results, the ``tool_call_id`` of the originating call.
An argument ``{"$result": id}`` references the result of another call in the same message or an earlier one.

Calls and results are hash-joined on conversation and call ID. Each message's calls are topologically sorted into
waves. A wave depends only on the results of earlier waves and is immediately followed by its own results. Invalid
steps are not dropped: they stay in the transcript, and their validation errors are listed in ``problems``.
"""

from collections.abc import Iterator, Mapping
from contextlib import suppress
from functools import partial
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    flatten,
    lit,
    make_valid_utf8,
    min_by,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillscope.llm.tasks import Columns, map_partitions
from tillscope.llm.tool_arguments import (
    Schema,
    canonical_json,
    check_schema_supported,
    parse_arguments,
    referenced_calls,
    find_schema_violations,
)
from tillscope.operators.groups import MAX_GROUP_ROWS, split_by_size
from tillscope.operators.salting import SaltedGroups
from tillscope.operators.series import POSITION, Series
from tillscope.sources.scratch import materialize, release_shuffles

# Longer conversations are split into parts of this many steps.
STEPS_PER_PART = 1000

_MESSAGES_PER_BATCH = 1000
_PLANNED_CALLS_SCHEMA = (
    "conv_id bigint, turn bigint, message bigint, calls array<struct<wave: int, call_id: string, name: string, "
    "arguments: string, needs: array<string>, problems: array<string>>>"
)


def _validate_call(call: Mapping[str, str | None], tools: Mapping[str, Schema]) -> dict:
    arguments = parse_arguments(call.get("arguments"))
    name = call.get("name")
    problems = [] if name in tools else ["unknown_tool"]
    if arguments is None:
        problems.append("malformed_arguments")
    else:
        problems += [
            f"invalid_argument {violation}"
            for violation in find_schema_violations(arguments, tools.get(name, True))
        ]
    args_json = canonical_json(call["arguments"] if arguments is None else arguments)
    deps = referenced_calls(arguments)
    return {
        "call_id": call.get("id"),
        "name": name,
        "arguments": args_json,
        "needs": deps,
        "problems": problems,
    }


def _plan_message(calls: list[dict | None], tools: Mapping[str, Schema]) -> list[dict]:
    """Validate a message's calls and assign their waves. Calls in or downstream of a cycle go in the last wave."""
    validated = [_validate_call(call or {}, tools) for call in calls]
    index_by_id = {
        call["call_id"]: i for i, call in reversed(list(enumerate(validated)))
    }
    sorter = TopologicalSorter(
        {
            i: [index_by_id[dep] for dep in call["needs"] if dep in index_by_id]
            for i, call in enumerate(validated)
        }
    )
    with suppress(CycleError):
        sorter.prepare()
    for wave, ready in enumerate(iter(sorter.get_ready, ())):
        for i in ready:
            validated[i]["wave"] = wave
        sorter.done(*ready)
    for call in validated:
        if call.setdefault("wave", len(validated)) == len(validated):
            call["problems"].append("dependency_cycle")
    return validated


def _plan_messages(
    batches: Iterator[pa.RecordBatch], tools: Mapping[str, Schema]
) -> Iterator[Columns]:
    for batch in (
        chunk
        for input_batch in batches
        for chunk in pa.table(input_batch).to_batches(_MESSAGES_PER_BATCH)
    ):
        planned_calls = [
            _plan_message(calls, tools) for calls in batch["tool_calls"].to_pylist()
        ]
        yield {name: batch[name] for name in ("conv_id", "turn", "message")} | {
            "calls": planned_calls
        }


def _slot(wave: Column | int, place: Column | int) -> Column:
    """Build ``slot``, a step's sort key within its conversation. Slots are compared field by field."""
    fields = {"wave": wave, "is_result": False, "place": place}
    return struct(
        "turn", "message", *(lit(value).alias(name) for name, value in fields.items())
    ).alias("slot")


def _call_join_key(id_col: str) -> Column:
    return when(
        col(id_col).isNotNull(), struct("conv_id", col(id_col).alias("call_id"))
    ).alias("link")


def _extract_steps(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per text, call or result, with its ``kind`` and original ``slot``. Duplicates share a slot."""

    def sanitize_call(call: Column) -> Column:
        return struct(
            *(
                make_valid_utf8(call[name]).alias(name)
                for name in ("id", "name", "arguments")
            )
        )

    log_df = messages.select(
        *(col(name).cast("bigint") for name in ("conv_id", "turn")),
        *(
            make_valid_utf8(name).alias(name)
            for name in ("role", "text", "tool_call_id")
        ),
        transform("tool_calls", sanitize_call).alias("tool_calls"),
    )
    log_df = log_df.withColumn("message", xxhash64(to_json(struct("*"))))
    has_calls = coalesce(size("tool_calls") > 0, lit(False))
    is_result = col("tool_call_id").isNotNull()
    texts_df = log_df.filter(is_result | ~has_calls | (col("text") != "")).select(
        "conv_id",
        _slot(-1, 0),
        when(is_result, "result").otherwise("text").alias("kind"),
        "role",
        "text",
        col("tool_call_id").alias("call_id"),
    )
    planned_df = map_partitions(
        log_df.filter(has_calls).drop("text"),
        partial(_plan_messages, tools=tools),
        _PLANNED_CALLS_SCHEMA,
    )
    calls_df = planned_df.select(
        "*", posexplode("calls").alias("place", "call")
    ).select(
        "conv_id",
        _slot(col("call.wave"), col("place")),
        lit("call").alias("kind"),
        "call.*",
    )
    return texts_df.unionByName(calls_df.drop("wave"), allowMissingColumns=True).select(
        "*", _call_join_key("call_id")
    )


def _first_occurrences(steps_df: DataFrame) -> DataFrame:
    """Return the first call slot, first result slot and ``tool`` name for each ``link`` join key."""
    keyed_df = steps_df.filter(col("link").isNotNull())
    calls, results = (
        keyed_df.filter(col("kind") == kind).groupBy("link")
        for kind in ("call", "result")
    )
    first_calls_df = calls.agg(
        F.min("slot").alias("call_slot"), min_by("name", "slot").alias("tool")
    )
    return first_calls_df.join(
        results.agg(F.min("slot").alias("result_slot")).hint("shuffle_hash"),
        "link",
        "full",
    )


def _link_results_to_calls(steps_df: DataFrame) -> DataFrame:
    """Assign each result a ``final_slot`` after its call, and add a row for each ``link_problem`` of a call.

    Only IDs and results pass through the joins; other message text and call arguments bypass them.
    """
    kind = col("kind")
    calls_df = steps_df.filter(col("kind") == "call")
    deps_df = calls_df.withColumn("need", explode("needs")).withColumns(
        {"kind": lit("need"), "link": _call_join_key("need")}
    )
    refs_df = (
        steps_df.filter(kind != "text")
        .union(deps_df.drop("need"))
        .select("conv_id", "slot", "kind", "link", "text")
    )
    joined_df = SaltedGroups(refs_df, ["link"], ["slot"]).look_up(
        _first_occurrences(steps_df)
    )
    problem = expr("""CASE
        WHEN kind = 'need' THEN IF(call_slot < slot AND result_slot IS NOT NULL, NULL, 'unmet_dependency')
        WHEN link IS NULL THEN 'missing_id'
        WHEN kind = 'call' AND slot != call_slot THEN 'repeated_id'
        WHEN result_slot IS NULL THEN 'missing_result'
        WHEN call_slot IS NULL THEN 'orphan_result'
        WHEN kind = 'result' AND slot != result_slot THEN 'repeated_result'
    END""")
    result_cols = {
        "kind": kind,
        "call_id": col("link.call_id"),
        "name": col("tool"),
        "text": col("text"),
    }
    slot_after_call = when(
        kind == "result", col("call_slot").withField("is_result", lit(True))
    )
    linked_df = joined_df.filter((kind == "result") | problem.isNotNull()).select(
        "conv_id",
        "slot",
        coalesce(slot_after_call, "slot").alias("final_slot"),
        problem.alias("link_problem"),
        *(
            when(kind == "result", value).alias(name)
            for name, value in result_cols.items()
        ),
    )
    non_results_df = steps_df.filter(kind != "result").withColumn(
        "final_slot", col("slot")
    )
    return non_results_df.unionByName(
        materialize(linked_df, "linked-steps"), allowMissingColumns=True
    )


def _merge_duplicate_steps(rows: DataFrame) -> DataFrame:
    """Deduplicate steps and merge their ``link_problem`` rows into ``problems``."""
    aggs = (
        first(name, ignorenulls=True).alias(name)
        for name in ("kind", "call_id", "json", "problems")
    )
    merged_df = rows.groupBy("conv_id", "final_slot", "slot").agg(
        *aggs, collect_set("link_problem").alias("more")
    )
    problems = concat(coalesce("problems", array()), sort_array("more"))
    return merged_df.withColumn(
        "problems", transform(problems, lambda x: struct("call_id", x.alias("problem")))
    )


def _json_object(**fields: Column) -> Column:
    """Serialize columns to match ``canonical_json``. Spark's output differs only in the letter case of hex escapes."""
    raw_json = to_json(
        struct(*(fields[key].alias(key) for key in sorted(fields))),
        {"ignoreNullFields": "false"},
    )
    normalized = raw_json
    for digit in "ABCDEF":
        normalized = regexp_replace(
            normalized, rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}", f"$1{digit.lower()}"
        )
    return when(raw_json.contains(r"\u00"), normalized).otherwise(raw_json)


def _step_json() -> Column:
    call_id = col("call_id")
    name = col("name")
    text = col("text")
    json_suffix = substr(
        _json_object(id=call_id, name=name, role=lit("tool_call")), lit(2)
    )
    return (
        when(
            col("kind") == "call",
            concat(lit('{"arguments":'), "arguments", lit(","), json_suffix),
        )
        .when(
            col("kind") == "result",
            _json_object(content=text, id=call_id, name=name, role=lit("tool_result")),
        )
        .when(col("kind") == "text", _json_object(content=text, role=col("role")))
    )


def tool_transcripts(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    part_steps: int = STEPS_PER_PART,
    max_task_steps: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Serialize each conversation as a canonical JSON array of steps. ``tools`` maps tool names to argument schemas.

    Returns ``conv_id``, a zero-based ``part``, ``n_steps``, ``n_calls``, ``is_valid``, ``problems`` (structs of
    ``call_id`` and ``problem``) and ``transcript``. Conversations longer than ``max_task_steps`` are sorted across
    multiple tasks. A call ID is matched to its first call and first result; later ones are reported as repeated.

    Exact duplicate rows are deduplicated. Messages in the same turn are ordered by hash, and null turns sort first.
    Rows with a null ``conv_id`` form one conversation. A null role or text is written as null. Text is never
    truncated, and is omitted only when it is empty and the message has calls. Arguments that are not a JSON object
    are written as a string, and orphan results keep their original turn. Other columns are ignored. Empty input
    returns no rows.
    """
    for schema in tools.values():
        check_schema_supported(schema)
    linked_df = _link_results_to_calls(
        materialize(_extract_steps(messages, tools), "logged-steps")
    )
    release_shuffles(messages.sparkSession)
    steps = split_by_size(
        linked_df.withColumn("json", _step_json()), ["conv_id"], max_task_steps
    ).map(_merge_duplicate_steps)
    ordered_df = Series.ordered(steps, "final_slot", "slot").rows()
    sorted_steps = sort_array(collect_list(struct(POSITION, "json", "problems")))
    return ordered_df.groupBy(
        "conv_id", expr(f"int(({POSITION} - 1) div {part_steps})").alias("part")
    ).agg(
        count("*").alias("n_steps"),
        count_if(col("kind") == "call").alias("n_calls"),
        bool_and(size("problems") == 0).alias("is_valid"),
        flatten(sorted_steps["problems"]).alias("problems"),
        concat(lit("["), array_join(sorted_steps["json"], ","), lit("]")).alias(
            "transcript"
        ),
    )
