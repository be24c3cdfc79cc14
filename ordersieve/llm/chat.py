"""Deduplicate chat logs and format them as training text.

A service that logs the full history with every request stores each conversation many times, as
increasingly long snapshots. To detect these, each turn gets a rolling hash of the turns up to it.
A snapshot whose final hash equals the hash preceding any turn is a prefix of a longer
conversation and is dropped with an anti-join. Deduplication shuffles only digests; the text is
shuffled once, for rendering.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`; other columns are ignored.
Turns are ordered by `turn`, which may have gaps and start at any value. Nulls sort last, and ties
are broken by digest. Duplicate rows count once. A null role defaults to `unknown`, null text is
treated as empty, and all rows with a null `conv_id` form a single conversation.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.llm.columns import bind, running, text_of, with_struct_fields
from ordersieve.sources.workspace import materialize

MAX_TURNS_PER_ROW = 4096

_CHUNK_BITS = 10
_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `before_role + role + after_role + text + after_text`."""

    before_role: str
    after_role: str
    after_text: str
    trained_roles: Collection[str] = ("assistant",)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")
PLAIN_TEMPLATE = ChatTemplate("", ": ", "\n\n")


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Drop conversations that are exact duplicates or prefixes of a longer conversation.

    Returns `conv_id`, `n_turns` and `n_copies`. Among `n_copies` identical conversations, the
    smallest id is kept. Conversations that diverge after a shared prefix are all kept.
    """
    return _deduplicate_by_prefix(
        _compute_turn_positions(_normalise_turns(turns))
    ).select("conv.conv_id", "n_turns", "n_copies")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    max_turns_per_row: int = MAX_TURNS_PER_ROW,
) -> DataFrame:
    """Deduplicate conversations and render them with a chat template.

    Returns the columns of `deduplicate_conversations` plus `part`, `text` and `loss_spans`.
    `loss_spans` cover the text and end-of-turn marker of each turn by one of the `trained_roles`,
    as end-exclusive code-point offsets. Each conversation is one row with `part` 0, unless it
    exceeds `max_turns_per_row` turns, in which case it is split into parts to bound the row size.
    """
    normalised = _normalise_turns(turns)
    positions = _compute_turn_positions(normalised)
    part = F.call_function(
        "div", F.col("position") - 1, F.lit(max_turns_per_row)
    ).alias("part")
    overflow_parts = materialize(
        positions.select("conv", "place", part).filter(F.col("part") > 0)
    )
    turns_by_part = (
        normalised.join(overflow_parts, ["conv", "place"], "left")
        .fillna({"part": 0})
        .groupBy("conv", "part")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
    )
    last_part = F.call_function("div", F.col("n_turns") - 1, F.lit(max_turns_per_row))
    retained_parts = _deduplicate_by_prefix(positions).withColumn(
        "part", F.explode(F.sequence(F.lit(0), last_part))
    )
    deduplicated = turns_by_part.join(retained_parts, ["conv", "part"])
    rendered = with_struct_fields(deduplicated, _render_turns(F.col("turns"), template))
    return rendered.select(
        "conv.conv_id", "n_turns", "n_copies", "part", "text", "loss_spans"
    )


def _normalise_turns(turns: DataFrame) -> DataFrame:
    """Normalise `role` and `text`, and build the null-safe struct join keys `conv` and `place`."""
    cleaned = turns.select(
        F.struct(F.col("conv_id").alias("conv_id")).alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        text_of("text").alias("text"),
    )
    # Hash the role length to make the boundary between role and text unambiguous.
    digest = [
        F.xxhash64(F.lit(x), F.length("role"), "role", "text").alias(x) for x in _LANES
    ]
    sort_key = F.struct(F.isnull("turn").alias("unnumbered"), "turn", *digest)
    return cleaned.select("conv", sort_key.alias("place"), "role", "text")


def _compute_turn_positions(normalised: DataFrame) -> DataFrame:
    """Materialize each distinct turn's 1-based `position` in its conversation, without the text."""
    sort_key = F.col("place")
    bucket = F.coalesce(
        F.shiftright(sort_key["turn"], _CHUNK_BITS), F.shiftright(sort_key["low"], 48)
    )
    distinct_turns = normalised.select("conv", "place").distinct()
    preceding_counts = _aggregate_preceding_turns(
        distinct_turns.withColumn("turns", F.lit(1).cast("long")),
        "place",
        F.struct(sort_key["unnumbered"], bucket),
        F.sum,
        ["turns"],
    )
    position = (F.zeroifnull("turns") + 1).alias("position")
    return materialize(preceding_counts.select("conv", "place", position))


def _deduplicate_by_prefix(positions: DataFrame) -> DataFrame:
    """Deduplicate by prefix hash, computed as the XOR of position-dependent turn hashes."""
    turn_hashes = [
        F.xxhash64("position", F.col("place")[lane]).alias(lane) for lane in _LANES
    ]
    hashed = positions.select("conv", "position", *turn_hashes)
    chunk_key = F.shiftright("position", _CHUNK_BITS)
    preceding_hashes = _aggregate_preceding_turns(
        hashed, "position", chunk_key, F.bit_xor, _LANES
    )
    prefix_hashes = preceding_hashes.select(*_LANES).dropna().distinct()
    snapshots = hashed.groupBy("conv").agg(
        *[F.bit_xor(lane).alias(lane) for lane in _LANES],
        F.max("position").alias("n_turns")
    )
    distinct_snapshots = snapshots.groupBy(*_LANES).agg(
        F.struct(F.min("conv.conv_id").alias("conv_id")).alias("conv"),
        F.max("n_turns").alias("n_turns"),
        F.count("*").alias("n_copies"),
    )
    return distinct_snapshots.join(prefix_hashes, list(_LANES), "left_anti")


def _aggregate_preceding_turns(
    turns: DataFrame,
    order_column: str,
    chunk_key: Column,
    agg_func: Callable[[str], Column],
    columns: Sequence[str],
) -> DataFrame:
    """Replace `columns` with `agg_func` over the conversation's preceding turns (null if none).

    Windows are partitioned by `chunk_key` to avoid sorting a huge conversation in a single task.
    Each chunk is seeded with an extra row holding the aggregate of the preceding chunks. That
    row's `order_column` is null, so it sorts first.
    """

    def build_window_aggs(
        partition_keys: Sequence[str], order_by: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {column: agg_func(column).over(window) for column in columns}

    chunked = turns.withColumn("chunk", chunk_key)
    seed_rows = (
        chunked.groupBy("conv", "chunk")
        .agg(*[agg_func(column).alias(column) for column in columns])
        .withColumns(build_window_aggs(["conv"], "chunk"))
        .dropna(subset=columns)
    )
    return (
        chunked.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(build_window_aggs(["conv", "chunk"], order_column))
        .filter(F.isnotnull(order_column))
        .drop("chunk")
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.after_text))

    def render_turn(turn: Column) -> Column:
        header = F.lit(template.before_role), turn["role"], F.lit(template.after_role)
        return F.concat(*header, render_body(turn))

    def build_loss_span(turn: Column, end: Column) -> Column:
        span = F.struct(
            (end - F.length(render_body(turn))).alias("start"), end.alias("end")
        )
        return F.when(turn["role"].isin(*template.trained_roles), span)

    def assemble(rendered_turns: Column) -> Column:
        lengths = F.transform(rendered_turns, lambda text: F.length(text))
        spans = F.zip_with(
            turns, running(lengths, lambda acc, x: acc + x), build_loss_span
        )
        return F.struct(
            F.concat_ws("", rendered_turns).alias("text"),
            F.array_compact(spans).alias("loss_spans"),
        )

    return bind(F.transform(turns, render_turn), assemble)
