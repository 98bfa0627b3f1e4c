"""Format conversations as training windows with a loss mask, using only DataFrame functions.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. A conversation that exceeds the
token budget is split at turn boundaries. Each subsequent window repeats the system turn and some
recent history. Repeated turns are excluded from the loss mask, so every assistant message
contributes to the loss exactly once.

To prevent special token injection, every ``<|`` in the input is escaped by adding a backslash
between the two characters, even if backslashes are already there. Parsing removes it again.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
)

from spendpanel.llm.chains import find_reachable
from spendpanel.llm.corpus import broadcast_if_small, join_salted, let
from spendpanel.operators.joins import null_safe_join
from spendpanel.operators.ranking import with_rank
from spendpanel.runtime import materialize_as_table

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"
# Template overhead per turn: two markers and two newlines.
TEMPLATE_TOKENS = 4
# Conversations with more turns are processed by multiple tasks, producing the same windows.
MAX_TASK_TURNS = 512

_ROLE_NEWLINE_TOKEN = "<|newline|>"


class _WindowLimits(NamedTuple):
    budget: int
    history_turns: int
    history_tokens: int

    @property
    def most_turns(self) -> int:
        """Upper bound on the number of new turns in a window."""
        return max(self.budget // TEMPLATE_TOKENS, 1)


def estimate_tokens(text: Column) -> Column:
    """Conservatively estimate tokens: one per pair of ASCII letters or per other non-space byte.

    ``octet_length`` is a strict upper bound for byte-level tokenizers, but wastes more of the budget.
    """
    continuation_bytes = octet_length(text) - length(text)
    return regexp_count(text, lit("[A-Za-z]{2}|[^ ]")) + continuation_bytes


def escape(text: Column) -> Column:
    """Escape anything in the text that could be parsed as a special token."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_windows(
    conversations: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of ``budget`` tokens.

    The output has ``conv_id``, ``first_turn`` (zero-based index of the first new turn), ``text``,
    ``n_tokens``, ``n_repeated`` (leading turns repeated from an earlier window) and ``loss_spans``
    (``start`` and exclusive ``end`` of each new assistant message, in code points). A window holds
    as many new turns as fit after the conversation's initial system turn, if any, and up to
    ``history_turns`` previous turns totalling at most ``history_tokens``. The turn preceding an
    assistant turn is included whenever both fit, regardless of ``history_tokens``. A turn that does
    not fit even without history is never truncated: it gets its own window, exceeding the budget.

    Null roles and texts are treated as empty strings, and null is a valid ``conv_id``. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows count as separate turns.
    Other columns are ignored, and empty input produces no windows.
    """
    limits = _WindowLimits(budget, history_turns, history_tokens)
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    escaped_role = replace(escape(role), lit("\n"), lit(_ROLE_NEWLINE_TOKEN))
    tokens = count_tokens(col("role")) + count_tokens(col("text")) + TEMPLATE_TOKENS
    turns = conversations.select(
        "conv_id", "turn", escaped_role.alias("role"), escape(text).alias("text")
    ).withColumns({"tokens": tokens, "is_answer": col("role") == ASSISTANT})
    long_convs = broadcast_if_small(
        turns.groupBy("conv_id").count().filter(f"count > {MAX_TASK_TURNS}")
    )
    if long_convs.count() == 0:
        return _build_windows_by_conversation(turns, limits)
    short_df, long_df = (
        null_safe_join(turns, long_convs, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _build_windows_by_conversation(short_df, limits).union(
        _build_windows_by_segment(long_df, limits)
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text into unescaped ``new_turns`` and ``loss_texts`` columns."""
    text = col("text")

    def parse_turn(rendered_turn: Column) -> Column:
        body = left(rendered_turn, length(rendered_turn) - len(TURN_END))
        parts = split(body, "\n", 2)
        role = unescape(replace(parts[0], lit(_ROLE_NEWLINE_TOKEN), lit("\n")))
        return struct(role.alias("role"), unescape(parts[1]).alias("text"))

    def extract_loss_text(span: Column) -> Column:
        return unescape(substring(text, span["start"] + 1, span["end"] - span["start"]))

    rendered_turns = split(text, re.escape(TURN_START))
    new_turns = F.filter(rendered_turns, lambda _, idx: idx > col("n_repeated"))
    return windows.withColumns(
        {
            "new_turns": transform(new_turns, parse_turn),
            "loss_texts": transform("loss_spans", extract_loss_text),
        }
    )


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _system_turn_struct() -> Column:
    return when(col("role") == SYSTEM, struct("role", "text", "tokens"))


def _listed(indexed_turns: DataFrame, keys: list[str], *fields: str) -> DataFrame:
    """Aggregate each group into one row with its ``system`` turn and a sorted ``turns`` array.

    Each element includes ``fields`` and ``before``, the exclusive prefix sum of the token counts.
    """
    running_total = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("place"))
    turn = struct("place", "before", "tokens", "is_answer", *fields)
    turns = sort_array(collect_list(turn))
    groups = indexed_turns.withColumn("before", running_total - col("tokens")).groupBy(
        *keys
    )
    return groups.agg(turns.alias("turns"), expr("any_value(system, true) AS system"))


def _build_windows_by_conversation(
    turns: DataFrame, limits: _WindowLimits
) -> DataFrame:
    """Collect each conversation into a single row and split it into windows sequentially."""

    def append_span(spans: Column, turn_idx: Column) -> Column:
        is_covered = turn_idx <= element_at(spans, -1)["last"]
        return when(is_covered, spans).otherwise(
            array_append(spans, _window_span(turn_idx, limits))
        )

    position = (
        row_number().over(Window.partitionBy("conv_id").orderBy(*_turn_order())) - 1
    )
    system_turn = when(col("place") == 0, _system_turn_struct())
    indexed_turns = turns.withColumn("place", position).withColumn(
        "system", system_turn
    )
    spans = aggregate(
        col("turns.place"), array(_window_span(lit(0), limits)), append_span
    )
    conversations = _listed(indexed_turns, ["conv_id"], "role", "text")
    return conversations.select("conv_id", inline(transform(spans, _render_window)))


def _build_windows_by_segment(turns: DataFrame, limits: _WindowLimits) -> DataFrame:
    """Compute window spans from token counts alone, then join the texts for each span.

    Overlapping segments compute the candidate span that begins at each turn. Each span points to
    the next, and the final windows are the spans reachable from the first turn.
    """
    keyed_turns = turns.withColumns(
        {"copy": spark_partition_id(), "key": struct("conv_id")}
    )
    ranked_turns = with_rank(
        keyed_turns, [*_turn_order(), asc("copy")], "place", within=["conv_id"]
    )
    indexed_turns = materialize_as_table(
        ranked_turns.withColumn("place", col("place") - 1)
    )
    system_turns = indexed_turns.filter("place = 0").select(
        "key", _system_turn_struct().alias("system")
    )

    segment_size = limits.most_turns
    join_keys = ["key", "place"]
    last_segment = f"(place + {limits.history_turns}) DIV {segment_size}"
    segment_ids = f"sequence(greatest(place DIV {segment_size} - 1, 0), {last_segment})"
    system_tokens = system_turns.withColumn(
        "system", col("system").dropFields("role", "text")
    )
    counts = join_salted(
        indexed_turns.select(*join_keys, "tokens", "is_answer"),
        system_tokens,
        "key",
        "place",
    )
    segments = _listed(
        counts.withColumn("segment", explode(expr(segment_ids))), ["key", "segment"]
    )

    def build_span_with_offset(first_new: Column) -> Column:
        offset = expr("turns[0].place")
        return let(
            _window_span(first_new, limits),
            lambda span: span.withField("shift", offset),
        )

    owned_indices = f"filter(sequence(0, size(turns) - 1), at -> turns[at].place DIV {segment_size} = segment)"
    spans = materialize_as_table(
        segments.select(
            "key", inline(transform(expr(owned_indices), build_span_with_offset))
        ).selectExpr(
            "key",
            "new + shift AS place",
            "start + shift AS start",
            "last + shift AS last",
        )
    )
    reachable = find_reachable(
        system_turns.selectExpr("key", "0L AS place"),
        spans.selectExpr(*join_keys, "last + 1"),
    )
    window_turns = (
        join_salted(
            materialize_as_table(spans.join(reachable, join_keys)),
            system_turns,
            "key",
            "place",
        )
        .selectExpr(
            "key", "place AS new", "system", "explode(sequence(start, last)) AS place"
        )
        .withColumn("system", expr("IF(place = new, system, NULL)"))
    )
    span = expr(
        "struct(0 AS start, int(new - turns[0].place) AS new, size(turns) - 1 AS last)"
    )
    windows = _listed(
        window_turns.join(indexed_turns, join_keys), ["conv_id", "new"], "role", "text"
    )
    return windows.select("conv_id", inline(transform(array(span), _render_window)))


def _should_repeat_system_turn(start: Column) -> Column:
    return col("system").isNotNull() & (col("turns")[start]["place"] > 0)


def _window_token_count(start: Column, last: Column) -> Column:
    """Count the tokens in a window over ``turns`` from ``start`` to ``last``, using prefix sums."""
    turns = col("turns")
    system_tokens = when(
        _should_repeat_system_turn(start), col("system.tokens")
    ).otherwise(0)
    return (
        system_tokens
        + turns[last]["before"]
        + turns[last]["tokens"]
        - turns[start]["before"]
    )


def _window_span(first_new: Column, limits: _WindowLimits) -> Column:
    """Return a window's ``start``, ``new`` and ``last`` turn indices, given its first new turn."""
    turns = col("turns")

    def is_valid_start(start: Column) -> Column:
        history_tokens = turns[first_new]["before"] - turns[start]["before"]
        is_prompt = (start == first_new - 1) & turns[first_new]["is_answer"]
        is_history_allowed = (history_tokens <= limits.history_tokens) | is_prompt
        return is_history_allowed & (
            _window_token_count(start, first_new) <= limits.budget
        )

    def build_span(start: Column) -> Column:
        def advance(last: Column, step: Column) -> Column:
            candidate = least(last + step, size(turns) - 1)
            return when(
                _window_token_count(start, candidate) <= limits.budget, candidate
            ).otherwise(last)

        binary_search_steps = lit(
            [1 << bit for bit in reversed(range(limits.most_turns.bit_length()))]
        )
        last = aggregate(binary_search_steps, first_new, advance)
        return struct(start.alias("start"), first_new.alias("new"), last.alias("last"))

    starts = F.filter(
        sequence(greatest(first_new - limits.history_turns, lit(0)), first_new),
        is_valid_start,
    )
    return let(coalesce(array_min(starts), first_new), build_span)


def _render_window(span: Column) -> Column:
    """Build the output struct for a ``_window_span`` over a row's ``turns``."""
    turns = col("turns")
    start = span["start"]
    first_new = span["new"]

    def render_turn(turn: Column) -> Column:
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), turn["text"], lit(TURN_END)
        )

    def build_window(prefix: Column) -> Column:
        def update_loss_mask(acc: Column, idx: Column) -> Column:
            turn = turns[idx]
            end = acc["length"] + length(render_turn(turn))
            text_end = end - len(TURN_END)
            loss_span = struct(
                (text_end - length(turn["text"])).alias("start"), text_end.alias("end")
            )
            is_loss_target = (idx >= first_new) & turn["is_answer"]
            spans = acc["spans"]
            spans = when(is_loss_target, array_append(spans, loss_span)).otherwise(
                spans
            )
            return struct(end.alias("length"), spans.alias("spans"))

        indices = sequence(start, span["last"])
        empty_spans = array().cast("array<struct<start: int, end: int>>").alias("spans")
        loss_mask = aggregate(
            indices,
            struct(length(prefix).alias("length"), empty_spans),
            update_loss_mask,
        )
        text = concat_ws(
            "", prefix, transform(indices, lambda idx: render_turn(turns[idx]))
        )
        return struct(
            turns[first_new]["place"].cast("long").alias("first_turn"),
            text.alias("text"),
            _window_token_count(start, span["last"]).alias("n_tokens"),
            (first_new - start + _should_repeat_system_turn(start).cast("int")).alias(
                "n_repeated"
            ),
            loss_mask["spans"].alias("loss_spans"),
        )

    return let(
        when(_should_repeat_system_turn(start), render_turn(col("system"))).otherwise(
            ""
        ),
        build_window,
    )
