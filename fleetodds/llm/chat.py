"""Format conversations as training windows that fit a token budget.

Conversations are split at turn boundaries using prefix sums of token counts. Each window starts
with the system turn and some history. Repeated turns are context only, so each assistant response
contributes to the loss exactly once. Implemented entirely with the DataFrame API.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.llm.chat_template import (
    TURN_END,
    header,
    parse_turns,
    unescape_markers,
    format_turn,
)
from fleetodds.llm.corpus import bind
from fleetodds.operators.joins import lookup_join
from fleetodds.operators.ranking import row_numbers
from fleetodds.sources.scratch import stage_table

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count using the common heuristic of four bytes per token."""
    return F.ceil(F.octet_length(text) / 4)


@dataclass(frozen=True)
class WindowBudget:
    """Token budget per window, and limits on the history repeated from the previous window.

    ``count_tokens`` is applied to each formatted turn. Conversations longer than ``section_turns``
    turns are distributed across tasks in sections of that size, and each section ends a window.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    count_tokens: Callable[[Column], Column] = estimated_tokens
    section_turns: int = 256

    def __post_init__(self):
        if self.tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "a window needs tokens, and less history than a section has turns"
            )


def build_chat_windows(
    conversations: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to one row per window.

    Each window has ``conv_id``, ``first_turn`` (the position of its first new turn), ``text``,
    ``n_tokens``, ``n_repeated`` (the number of leading turns repeated from earlier windows) and
    ``loss_spans`` (the ``start`` and ``length``, in code points, of its new assistant responses).

    Turns are never truncated or dropped: one that doesn't fit alongside the system turn gets its
    own window, flagged ``over_budget``. A null role or text is treated as empty, and null is a
    valid ``conv_id``. Null turn numbers sort last, ties are broken by role and text, and duplicate
    rows count as separate turns. Other columns are ignored, and empty input produces no windows.
    """
    turns = conversations.select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        *(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")),
    )
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = stage_table(
        turn_counts.filter(F.col("count") > budget.section_turns).select("conv_id")
    )
    if long_ids.isEmpty():
        sections = _group_conversations(turns)
    else:
        short_df, long_df = (
            lookup_join(turns, long_ids, ["conv_id"], how) for how in ("anti", "semi")
        )
        sections = _group_conversations(short_df).unionByName(
            _split_into_sections(long_df, budget)
        )
    windows = bind(
        _format_turns(budget),
        lambda formatted: _build_section_windows(formatted, budget),
    )
    return sections.select("conv_id", F.inline(windows))


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add ``new_turns`` and unescaped ``loss_texts``, parsed from the text and loss spans."""
    text = F.col("text")
    span_texts = F.transform(
        "loss_spans", lambda span: text.substr(span["start"] + 1, span["length"])
    )
    return windows.withColumns(
        {
            "new_turns": F.filter(
                parse_turns(text), lambda _, i: i >= F.col("n_repeated")
            ),
            "loss_texts": F.transform(
                span_texts, lambda span_text: unescape_markers(span_text)
            ),
        }
    )


def _group_conversations(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
    numbered = F.transform(
        sorted_turns, lambda turn, i: _turn_struct(i, turn["role"], turn["text"])
    )
    return turns.groupBy("conv_id").agg(
        numbered.alias("turns"), F.lit(0).alias("n_carried")
    )


def _split_into_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Split long conversations into sections, each prefixed with ``n_carried`` context turns."""
    # Break ties by input partition id so that even duplicate rows are distributed across tasks.
    tagged_df = turns.withColumn("origin", F.spark_partition_id())
    sort_cols = [*_TURN_ORDER, "origin"]
    numbered_df = row_numbers(
        tagged_df, sort_cols, "number", by=["conv_id"], size_into="n_turns"
    )
    size = budget.section_turns
    base_section = F.expr(f"(number - 1) div {size}")
    last_section = F.expr(f"(n_turns - 1) div {size}")
    history_section = F.least(
        F.expr(f"(number - 1 + {budget.history_turns}) div {size}"), last_section
    )
    end_section = F.when(
        F.expr("number = 1 AND role = 'system'"), last_section
    ).otherwise(history_section)
    exploded_df = numbered_df.withColumn(
        "section", F.explode(F.sequence(base_section, end_section))
    )
    turn = _turn_struct(F.col("number") - 1, F.col("role"), F.col("text"))
    sections = exploded_df.groupBy("conv_id", "section").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.count_if(base_section < F.col("section")).cast("int").alias("n_carried"),
    )
    return sections.drop("section")


def _turn_struct(position: Column, role: Column, text: Column) -> Column:
    return F.struct(
        position.cast("long").alias("position"), role.alias("role"), text.alias("text")
    )


def _format_turns(budget: WindowBudget) -> Column:
    def apply_template(turn: Column) -> Column:
        return turn.withField("text", format_turn(turn["role"], turn["text"]))

    def add_token_count(turn: Column) -> Column:
        return turn.withField("tokens", budget.count_tokens(turn["text"]).cast("long"))

    return F.transform(F.transform("turns", apply_template), add_token_count)


def _build_section_windows(turns: Column, budget: WindowBudget) -> Column:
    """Build the windows of one section from its formatted turns."""
    n_pinned = ((turns[0]["position"] == 0) & (turns[0]["role"] == "system")).cast(
        "int"
    )
    spans = bind(
        _prefix_sums(turns["tokens"]),
        lambda offsets: _plan_spans(offsets, n_pinned, budget),
    )

    def build_window(span: Column) -> Column:
        is_first_window = (F.col("n_carried") == 0) & (span["new"] == n_pinned)
        n_repeated = F.when(is_first_window, 0).otherwise(
            n_pinned + span["new"] - span["history"]
        )
        span_turns = F.slice(turns, span["history"] + 1, span["stop"] - span["history"])
        window_turns = F.concat(F.slice(turns, 1, n_pinned), span_turns)
        return bind(
            window_turns,
            lambda bound_turns: _render_window(bound_turns, n_repeated, budget),
        )

    return F.transform(spans, build_window)


def _plan_spans(
    token_offsets: Column, n_pinned: Column, budget: WindowBudget
) -> Column:
    """Compute each window's span: repeated turns ``[history, new)``, new turns ``[new, stop)``."""
    n_turns = F.size(token_offsets) - 1
    available_tokens = budget.tokens - token_offsets[n_pinned]

    def start_span(first_new: Column) -> Column:
        stop = F.least(first_new + 1, n_turns)
        candidates = F.sequence(
            F.greatest(n_pinned, first_new - budget.history_turns), first_new
        )
        min_offset = F.greatest(
            token_offsets[first_new] - budget.history_tokens,
            token_offsets[stop] - available_tokens,
        )
        history_start = F.least(
            F.array_min(F.filter(candidates, lambda i: token_offsets[i] >= min_offset)),
            first_new,
        )
        return F.struct(
            history_start.alias("history"), first_new.alias("new"), stop.alias("stop")
        )

    def add_turn(spans: Column, turn_index: Column) -> Column:
        last_span = F.element_at(spans, -1)
        extended = F.array_append(
            F.slice(spans, 1, F.size(spans) - 1),
            last_span.withField("stop", turn_index + 1),
        )
        fits = (
            token_offsets[turn_index + 1] - token_offsets[last_span["history"]]
            <= available_tokens
        )
        return F.when(fits, extended).otherwise(
            F.array_append(spans, start_span(turn_index))
        )

    first_index = F.greatest(F.col("n_carried"), n_pinned)
    remaining_indices = F.filter(
        F.sequence(F.lit(0), n_turns - 1), lambda i: i > first_index
    )
    initial_spans = F.array(start_span(first_index)).cast(
        "array<struct<history int, new int, stop int>>"
    )
    return F.aggregate(remaining_indices, initial_spans, add_turn)


def _render_window(turns: Column, n_repeated: Column, budget: WindowBudget) -> Column:
    header_length = F.length(header(F.lit("assistant")))
    new_indices = F.sequence(n_repeated, F.size(turns) - 1)
    assistant_indices = F.filter(new_indices, lambda i: turns[i]["role"] == "assistant")

    def build_loss_span(start: Column, stop: Column) -> Column:
        length = stop - start - header_length - len(TURN_END)
        return F.struct((start + header_length).alias("start"), length.alias("length"))

    char_offsets = _prefix_sums(F.transform(turns["text"], lambda text: F.length(text)))
    spans = bind(
        char_offsets,
        lambda offsets: F.transform(
            assistant_indices, lambda i: build_loss_span(offsets[i], offsets[i + 1])
        ),
    )
    n_tokens = F.aggregate(
        turns["tokens"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return F.struct(
        turns[n_repeated]["position"].alias("first_turn"),
        F.array_join(turns["text"], "").alias("text"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
        n_repeated.alias("n_repeated"),
        spans.cast("array<struct<start int, length int>>").alias("loss_spans"),
    )


def _prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of an array, with a leading zero."""
    initial = F.array(F.lit(0)).cast("array<long>")
    return F.aggregate(
        values, initial, lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)
    )
