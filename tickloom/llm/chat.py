"""Format conversations with tool calls as canonical JSON records, using only built-in DataFrame functions.

A turn has ``conv_id``, ``turn``, ``role`` and ``text``. It may include ``tool_calls``, an array of (id,
name, arguments as JSON text), and a turn with role 'tool' holds the result of the call in its ``tool_call_id``.
An argument references the result of another call if its entire value is ``${id}``.

Only IDs and tool results pass through joins. All other text is shuffled once, when records are assembled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    when,
    zeroifnull,
)

from tickloom.functions.arrays import bind, evaluate_once
from tickloom.functions.json_values import allow_duplicate_keys, parse_json_object
from tickloom.llm.json_schema import find_violations
from tickloom.relational.joins import lookup_join
from tickloom.storage.workspace import materialize

ROLES = ("system", "user", "assistant", "tool")
TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
REFERENCE_PATTERN = r"\$\{([\w.:-]+)\}"

# Each record is a single row, and a task holds several copies of it in memory. This is about 15 million tokens.
MAX_RECORD_BYTES = 64 * 1024**2

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*+"'
# VARIANT stores plain decimals of up to this many digits exactly, and all other numbers as doubles.
_MAX_DECIMAL_PRECISION = 38
_CALL_KEY = ["conv_id", "call_id"]
_TURN_KEY = ["conv_id", "turn"]


def format_chats(
    turns: DataFrame,
    tools: Mapping[str, Mapping],
    turns_per_record: int | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return one row per conversation: conv_id, part, n_messages, n_calls, ``problems``, ``valid`` and ``json``.

    ``tools`` maps each tool name to the JSON Schema of its arguments. A turn's calls are topologically sorted
    by their references, and their results follow the turn in that order, regardless of where they were
    logged. The JSON, including the arguments, has sorted, unique keys and no extra whitespace.

    Invalid data is kept and reported in ``problems`` as (turn, call_id, problem). A result with no matching
    call stays at its own turn. Duplicate rows are deduplicated, and null text is treated as empty. A row with
    a null conversation or turn, or that loses a conflict with another row for the same turn, becomes a separate
    record with a null ``part``. Arguments containing a number that would lose precision when parsed are kept
    as text and flagged 'inexact_number'.

    By default each conversation is a single record (part 0), regardless of its turn count. Set
    ``turns_per_record`` to start a new part every N turn numbers. Otherwise only conversations larger than
    ``max_record_bytes`` are split. No data is lost, and each of their parts is flagged 'too_large_for_a_row'.
    """
    if turns_per_record is not None and turns_per_record < 1:
        raise ValueError("a record holds at least one turn")
    allow_duplicate_keys(turns.sparkSession)
    normalized = _normalize_turns(turns)
    flagged = _flag_conflicting_turns(normalized)
    is_result = (col("role") == "tool").eqNullSafe(True) & (F.size("tool_calls") == 0)
    non_results = _with_ordered_calls(flagged.filter(~is_result), tools)
    calls = non_results.filter("aside IS NULL").select(
        *_TURN_KEY, posexplode("calls").alias("step", "call")
    )
    calls = calls.selectExpr(
        *_TURN_KEY,
        "step + 1 AS step",
        "call.id AS call_id",
        "call.name",
        "call.outside",
    )
    calls = materialize(calls, "tool-calls")
    links = materialize(
        _link_calls_to_results(calls, flagged.filter(is_result)), "tool-links"
    )

    entries = _build_turn_entries(non_results)
    for extra_entries in (
        _build_result_entries(flagged.filter(is_result), links),
        _build_link_entries(links),
        _build_reference_entries(calls, links),
    ):
        entries = entries.unionByName(extra_entries, allowMissingColumns=True)
    if turns_per_record:
        return _assemble_records(
            entries, expr(f"turn div {turns_per_record}"), is_forced=lit(False)
        )
    with_stride = lookup_join(
        entries,
        materialize(
            _find_oversized_conversations(normalized, max_record_bytes), "oversized"
        ),
        "conv_id",
        "left",
    )
    return _assemble_records(
        with_stride,
        expr("coalesce((turn - first_turn) div stride, 0)"),
        is_forced=isnotnull("stride"),
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    """Select the expected columns, fill in missing optional ones, and add a content hash as ``version``."""
    calls = lit(None).cast(TOOL_CALLS_SCHEMA)
    tool_call_id = lit(None)
    if "tool_calls" in turns.columns:
        calls = transform(
            "tool_calls",
            lambda call: struct(call["id"], call["name"], call["arguments"]),
        )
    if "tool_call_id" in turns.columns:
        tool_call_id = col("tool_call_id")
    content_cols = {
        "role": lower(trim("role")),
        "text": coalesce("text", lit("")),
        "tool_calls": coalesce(calls.cast(TOOL_CALLS_SCHEMA), array()),
        "call_id": tool_call_id.cast("string"),
    }
    normalized = turns.select(
        *_TURN_KEY, *(value.alias(name) for name, value in content_cols.items())
    )
    return normalized.withColumn("version", md5(to_json(struct(*content_cols))))


def _flag_conflicting_turns(turns: DataFrame) -> DataFrame:
    """Add ``aside``: the ``version`` of rows that have a null key or lose a turn conflict, otherwise null.

    It serves as the grouping key that puts each such row in a separate record.
    """
    by_turn = turns.dropna(subset=_TURN_KEY).groupBy(*_TURN_KEY)
    versions = by_turn.agg(
        F.min("version").alias("winner"), F.max("version").alias("last")
    )
    conflicts = materialize(
        versions.filter("winner != last").drop("last"), "disputed-turns"
    )
    is_unplaced = isnull("conv_id") | isnull("turn") | (col("version") != col("winner"))
    return lookup_join(turns, conflicts, _TURN_KEY, "left").withColumn(
        "aside", when(is_unplaced, col("version"))
    )


def _with_ordered_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Add ``calls``: the turn's calls, parsed, validated and topologically sorted.

    A call's depth is the length of its longest dependency chain. Depths converge after one relaxation pass per
    call, except in or downstream of a cycle, where they exceed the number of calls.
    """
    calls, ids = col("tool_calls"), col("ids")

    def extract_references(call: Column) -> Column:
        # Also match every other JSON string, so that a match never starts inside one.
        pattern = lit(rf'"{REFERENCE_PATTERN}"(?!\s*:)|{_JSON_STRING_PATTERN}')
        matches = regexp_extract_all(coalesce(call["arguments"], lit("")), pattern, 1)
        return array_distinct(array_remove(matches, ""))

    def relax_depths(depths: Column, _: Column) -> Column:
        def compute_depth(indices: Column) -> Column:
            return (
                coalesce(
                    array_max(transform(indices, lambda index: get(depths, index))),
                    lit(0),
                )
                + 1
            )

        return transform("needs", compute_depth)

    def build_validated_call(sort_key: Column) -> Column:
        call = calls[sort_key.at]
        return bind(
            parse_json_object(call["arguments"]),
            lambda arguments: struct(
                call["id"].alias("id"),
                call["name"].alias("name"),
                array_except(extract_references(call), ids).alias("outside"),
                _serialize_call(call, arguments).alias("json"),
                _validate_call(
                    call, arguments, sort_key.depth > F.size(calls), tools
                ).alias("problems"),
            ),
        )

    def find_dependency_indices(call: Column) -> Column:
        return transform(
            extract_references(call),
            lambda id_: array_position(ids, id_).cast("int") - 1,
        )

    depths = aggregate(calls, array_repeat(lit(1), F.size(calls)), relax_depths)
    order = sort_array(
        transform(
            depths, lambda depth, index: struct(depth.alias("depth"), index.alias("at"))
        )
    )
    return (
        turns.withColumn("ids", col("tool_calls.id"))
        .withColumn("needs", evaluate_once(transform(calls, find_dependency_indices)))
        .withColumn("calls", evaluate_once(transform(order, build_validated_call)))
    )


def _serialize_call(call: Column, arguments: Column) -> Column:
    """Build a call's output struct. Arguments that are not a JSON object or would lose precision stay as text."""
    is_lossless = arguments.isNotNull() & ~_has_inexact_number(call["arguments"])
    function = struct(
        when(is_lossless, arguments).alias("arguments"),
        call["name"].alias("name"),
        when(~is_lossless, call["arguments"]).alias("unparsed_arguments"),
    )
    return struct(
        function.alias("function"),
        call["id"].alias("id"),
        lit("function").alias("type"),
    )


def _has_inexact_number(json_text: Column) -> Column:
    def significant_digits(number: Column) -> Column:
        return btrim(regexp_replace(number, r"[eE].*|\.", ""), lit("0"))

    def is_inexact(number: Column) -> Column:
        is_double = number.rlike("[eE]") | (
            length(replace(number, lit("."))) > _MAX_DECIMAL_PRECISION
        )
        return is_double & (
            significant_digits(number)
            != significant_digits(number.try_cast("double").cast("string"))
        )

    numbers = regexp_extract_all(
        json_text, lit(rf"{_JSON_STRING_PATTERN}|(\d[\d.eE+-]*+)"), 1
    )
    return exists(array_remove(numbers, ""), is_inexact)


def _validate_call(
    call: Column, arguments: Column, is_cyclic: Column, tools: Mapping[str, Mapping]
) -> Column:
    schema_violations = when(lit(False), array())
    for name, schema in tools.items():
        schema_violations = schema_violations.when(
            call["name"] == name,
            find_violations(arguments, schema, REFERENCE_PATTERN, "arguments"),
        )
    call_problems = _problem_names(
        missing_call_id=call["id"].isNull(),
        malformed_arguments=arguments.isNull(),
        inexact_number=arguments.isNotNull() & _has_inexact_number(call["arguments"]),
        cycle=is_cyclic,
    )
    return _with_problem_location(
        concat(call_problems, schema_violations.otherwise(array(lit("unknown_tool")))),
        call["id"],
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per call ID with its first ``call``, an ``is_reused`` flag and the turn of its first result.

    Both sides are pre-aggregated to one narrow row per ID, so the hash join has no hot keys.
    """
    call_position = struct("turn", "step", "name")
    first_calls = calls.groupBy(*_CALL_KEY).agg(
        F.min(call_position).alias("call"),
        (F.min(call_position) != F.max(call_position)).alias("is_reused"),
    )
    first_results = (
        results.filter("aside IS NULL")
        .groupBy(*_CALL_KEY)
        .agg(F.min("turn").alias("result_turn"))
    )
    return first_calls.filter("call_id IS NOT NULL").join(
        first_results.hint("shuffle_hash"), _CALL_KEY, "left"
    )


def _build_turn_entries(turns: DataFrame) -> DataFrame:
    """Build one entry per turn. Entries hold a ``message`` or only ``problems``, and sort by ``turn`` and ``step``."""
    message = struct(
        col("text").alias("content"),
        "role",
        col("call_id").alias("tool_call_id"),
        when(F.size("calls") > 0, col("calls.json")).alias("tool_calls"),
    )
    turn_problems = _problem_names(
        unplaced_turn=isnotnull("aside"),
        unknown_role=isnull("role") | ~col("role").isin(*ROLES),
        call_by_other_role=(F.size("calls") > 0) & (col("role") != "assistant"),
    )
    return turns.select(
        *_TURN_KEY,
        "aside",
        lit(0).alias("step"),
        to_json(message, {"ignoreNullFields": "true"}).alias("message"),
        F.size("calls").alias("n_calls"),
        concat(
            _with_problem_location(turn_problems, col("call_id")),
            flatten("calls.problems"),
        ).alias("problems"),
    )


def _build_result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    is_placed = isnull("aside")
    call = when(is_placed & (col("turn") == col("result_turn")), col("call"))
    message = struct(
        col("text").alias("content"),
        call["name"].alias("name"),
        "role",
        col("call_id").alias("tool_call_id"),
    )
    problems = _problem_names(
        unplaced_turn=~is_placed,
        orphan_result=is_placed & isnull("call"),
        repeated_result=is_placed & (col("turn") != col("result_turn")),
    )
    return lookup_join(results, links, _CALL_KEY, "left").select(
        "conv_id",
        coalesce(call["turn"], "turn").alias("turn"),
        "aside",
        zeroifnull(call["step"]).alias("step"),
        to_json(message, {"ignoreNullFields": "true"}).alias("message"),
        lit(0).alias("n_calls"),
        _with_problem_location(problems, col("call_id")).alias("problems"),
    )


def _build_link_entries(links: DataFrame) -> DataFrame:
    problems = _problem_names(
        missing_result=isnull("result_turn"), reused_call_id=col("is_reused")
    )
    invalid_links = links.filter("result_turn IS NULL OR is_reused").withColumn(
        "turn", col("call.turn")
    )
    return invalid_links.select(
        *_TURN_KEY, _with_problem_location(problems, col("call_id")).alias("problems")
    )


def _build_reference_entries(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Report cross-turn references that do not resolve to a call in an earlier turn."""
    references = calls.select(
        *_TURN_KEY, col("call_id").alias("caller"), explode("outside").alias("call_id")
    )
    unresolved = lookup_join(references, links, _CALL_KEY, "left").filter(
        "call IS NULL OR call.turn > turn"
    )
    return unresolved.select(
        *_TURN_KEY,
        _with_problem_location(array(lit("unresolved_reference")), col("caller")).alias(
            "problems"
        ),
    )


def _find_oversized_conversations(turns: DataFrame, max_bytes: int) -> DataFrame:
    """Return conversations over ``max_bytes``, with their ``first_turn`` and ``stride`` (turn numbers per part)."""
    size = F.sum(octet_length(to_json(struct("role", "text", "tool_calls")))).alias(
        "size"
    )
    sizes = turns.groupBy("conv_id").agg(
        size, F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn")
    )
    stride = f"ceil((double(last_turn) - first_turn + 1) / ceil(size / {max_bytes})) AS stride"
    return sizes.filter(col("size") > max_bytes).selectExpr(
        "conv_id", "bigint(first_turn) AS first_turn", stride
    )


def _assemble_records(entries: DataFrame, part: Column, is_forced: Column) -> DataFrame:
    is_placed = isnull("aside")
    message = when(isnotnull("message"), struct("turn", "step", "n_calls", "message"))
    records = entries.groupBy(
        "conv_id", when(is_placed, part).alias("part"), "aside"
    ).agg(
        sort_array(collect_set(message)).alias("messages"),
        flatten(collect_set("problems")).alias("problems"),
        F.min(when(is_placed & is_forced, col("turn"))).alias("turn"),
    )
    size_problems = _with_problem_location(
        _problem_names(too_large_for_a_row=isnotnull("turn")), lit(None).cast("string")
    )
    records = records.withColumn(
        "problems", sort_array(concat("problems", size_problems))
    )
    return records.select(
        "conv_id",
        "part",
        F.size("messages").alias("n_messages"),
        aggregate("messages.n_calls", lit(0), lambda total, count: total + count).alias(
            "n_calls"
        ),
        "problems",
        (F.size("problems") == 0).alias("valid"),
        concat(
            lit('{"messages":['), array_join("messages.message", ","), lit("]}")
        ).alias("json"),
    )


def _problem_names(**conditions: Column) -> Column:
    """Return an array of the problem names whose condition is true."""
    return F.filter(
        array(*(when(condition, name) for name, condition in conditions.items())),
        isnotnull,
    )


def _with_problem_location(problems: Column, call_id: Column) -> Column:
    return transform(
        problems,
        lambda problem: struct(
            "turn", call_id.alias("call_id"), problem.alias("problem")
        ),
    )
