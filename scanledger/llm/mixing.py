"""Weighted interleaving of data sources using Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Block ``j`` (zero-based) of a source with share ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. This meets all
deadlines, so after any ``t`` slots every source is less than one block away from its target of ``w * t``.

With integer weights, the schedule repeats with a period equal to their sum. Only one period is therefore computed, and
each block's slot is derived arithmetically. A long period is split into segments that are computed in parallel. Only
built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from scanledger.llm.rows import prefix_columns, restore_columns, with_positions
from scanledger.operators.joins import size_aware_lookup_join
from scanledger.settings import SHUFFLE_PARTITIONS
from scanledger.storage.workspace import materialize

# Maximum sum of caller-supplied weights. Schedules with a period up to this length are broadcast.
MAX_PERIOD = 10_000
# Minimum number of slots per schedule segment.
_MIN_SEGMENT_LENGTH = 256


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    block_rows: int = 4,
    epochs: int = 1,
    seed: int = 0,
    id_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a position in a mix that interleaves each ``source`` by its integer ``weight`` in ``weights``.

    Each source's rows are shuffled by the hash of ``seed`` and ``id_columns``, then split into blocks of
    ``block_rows``; the last may be shorter. Adds the row's ``epoch``, ``block`` and ``position`` within the block, the
    source's ``target_share``, and the block's ``release``, ``deadline`` and ``slot``. The mix ends at the first slot
    whose source has completed ``epochs`` passes. Earlier slots are contiguous and flagged ``in_mix``; read them ordered
    by slot and position. Every row is returned once, plus once for each later epoch in which it is part of the mix.

    Null is treated as a regular source, and duplicate weight entries are summed. A source without a positive weight
    gets no slots; a weight without rows is ignored. Deadline ties are broken by source name. Rows with equal
    ``id_columns``, such as duplicates, get consecutive positions. Texts are never read. Other columns pass through
    unless their names collide with an output column. Empty input returns an empty DataFrame.
    """
    if block_rows < 1 or epochs < 1:
        raise ValueError("block_rows and epochs must be positive")
    # Wrap the source in a struct to make the join key null-safe.
    rows = prefix_columns(
        docs, source=struct("source"), draw=xxhash64(lit(seed), *id_columns)
    )
    block_counts = rows.groupBy("source").agg(
        _ceil_div(F.count("*"), lit(block_rows)).alias("blocks")
    )
    sources, period = _validate_weights(weights, block_counts)
    return _assign_mix_positions(rows, sources, period, block_rows, epochs)


def tempered_weights(
    docs: DataFrame, exponent: float = 0.5, block_rows: int = 4, period: int = 4096
) -> DataFrame:
    """Compute temperature-scaled weights that downsample large sources without oversampling small ones.

    A source's target share of the corpus is proportional to its size raised to ``exponent``, capped at its actual
    size. Weights are rounded down so that they sum to at most ``period`` and no source is exhausted early. A source
    with less than one block per period gets zero weight. ``tempered_mix`` meets the targets without rounding.
    """
    return _targets_to_weights(
        _compute_tempered_targets(docs, exponent, block_rows, period), block_rows
    )


def tempered_mix(
    docs: DataFrame, exponent: float = 0.5, block_rows: int = 4, period: int = 4096
) -> DataFrame:
    """Mix any number of sources so that each gets at least its target, as defined in ``tempered_weights``.

    Shares are the unrounded target block counts divided by their sum, so no source is exhausted before all targets are
    met. Sources with less than one block per ``period`` slots are pooled under the name of the largest of them. If the
    pool is still below that minimum, it is merged into the smallest remaining source. The added ``pool`` column is the
    name under which a row is mixed, and blocks and shares refer to the pool. See ``mix_sources`` for the other output
    columns and the handling of nulls, duplicate rows, extra columns and empty input.
    """
    if block_rows < 1 or period < 1:
        raise ValueError("block_rows and period must be positive")
    targets = materialize(_compute_tempered_targets(docs, exponent, block_rows, period))
    has_weight = col("blocks") >= col("periods")
    size_key = struct("rows", "source")
    max_unweighted = F.max(when(~has_weight, size_key))
    min_weighted = F.min(when(has_weight, size_key))
    is_undersized = _ceil_div(
        F.sum(when(~has_weight, col("rows"))), lit(block_rows)
    ) < F.max("periods")
    pool_name = lit(
        targets.agg(
            coalesce(when(is_undersized, min_weighted), max_unweighted)["source"]
        ).first()[0]
    )
    pool = struct(
        when(has_weight, col("origin.source")).otherwise(pool_name).alias("source")
    )
    members = targets.withColumn("origin", struct("source")).withColumn("source", pool)
    blocks, weight = (
        _ceil_div(F.sum(name), lit(block_rows)) for name in ("all_rows", "rows")
    )
    pools = members.groupBy("source").agg(
        blocks.alias("blocks"), weight.alias("weight")
    )
    pools = materialize(pools.filter(col("weight") > 0))
    total_slots = pools.agg(F.sum("weight")).first()[0] or 0

    # Safe to broadcast: at most ``period`` sources can have a weight.
    weighted_sources = broadcast(
        members.filter(has_weight).select("origin", "blocks", "periods")
    )
    rows = prefix_columns(
        docs, origin=struct("source"), draw=xxhash64(lit(0), "doc_id")
    )
    rows = rows.join(weighted_sources, "origin", "left").select(
        *rows.columns, pool.alias("source")
    )
    downsampled = members.filter(
        col("source.source").eqNullSafe(pool_name) & (col("rows") < col("all_rows"))
    )
    ordered = rows if downsampled.isEmpty() else _with_surplus_last(rows, downsampled)
    return _assign_mix_positions(
        ordered, pools, total_slots, block_rows, pool=col("source.source")
    )


def _assign_mix_positions(
    rows: DataFrame,
    sources: DataFrame,
    period: int,
    block_rows: int,
    epochs: int = 1,
    **extra_columns: Column,
) -> DataFrame:
    """Restore the original columns of ``rows`` and add mix positions. The mix ends when a source is exhausted."""
    schedule = materialize(_build_schedule(sources, period))
    if period <= MAX_PERIOD:
        schedule = broadcast(schedule)

    block, weight = col("block"), col("weight")
    slot = _floor_div(block, weight) * period + col("offset")

    def with_slot(blocks: DataFrame) -> DataFrame:
        keyed_blocks = blocks.withColumn("turn", block % weight)
        return keyed_blocks.join(schedule, ["source", "turn"], "left").withColumn(
            "slot", slot
        )

    end_slot = (
        with_slot(sources.withColumn("block", epochs * col("blocks")))
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    in_mix = coalesce(col("slot") < end_slot, lit(False))
    numbered = with_positions(rows, "source", "draw").join(
        broadcast(sources), "source", "left"
    )
    exploded = numbered.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    epoch_offset = col("epoch") * coalesce("blocks", lit(0))
    scheduled = with_slot(
        exploded.withColumn(
            "block", epoch_offset + _floor_div(col("position"), lit(block_rows))
        )
    )
    return restore_columns(
        scheduled.filter(in_mix | (col("epoch") == 0)),
        "epoch",
        "block",
        position=col("position") % block_rows,
        target_share=coalesce(try_divide(weight, lit(period)), lit(0.0)),
        release=_release_slot(block, weight, period),
        deadline=_deadline_slot(block, weight, period),
        slot="slot",
        in_mix=in_mix,
        **extra_columns,
    )


def _with_surplus_last(rows: DataFrame, downsampled: DataFrame) -> DataFrame:
    """Adjust the ``draw`` sort key so that rows beyond their origin's target sort last and displace no other rows."""
    targets = materialize(downsampled.select("origin", "rows"))
    numbered = size_aware_lookup_join(
        materialize(with_positions(rows, "origin", "draw")), targets, "origin", "left"
    )
    sort_offset = when(col("position") >= col("rows"), 2**62).otherwise(-(2**62))
    return numbered.withColumn("draw", shiftright("draw", 1) + sort_offset).select(
        *rows.columns
    )


def _compute_tempered_targets(
    docs: DataFrame, exponent: float, block_rows: int, period: int
) -> DataFrame:
    """Compute target ``rows`` and ``blocks`` per ``source``, its size (``all_rows``) and the total ``periods``."""
    blocks = col("blocks")
    counts = materialize(docs.groupBy("source").agg(F.count("*").alias("rows")))
    sizes = counts.withColumns(
        {"all_rows": col("rows"), "blocks": _ceil_div(col("rows"), lit(block_rows))}
    )
    scale = sizes.agg(try_divide(F.sum(blocks), F.sum(blocks**exponent))).scalar()
    targets = sizes.withColumn(
        "blocks", least(blocks, F.round(blocks**exponent * scale).cast("bigint"))
    )
    periods = targets.agg(_ceil_div(F.sum(blocks), lit(period))).scalar()
    return targets.withColumns(
        {"rows": least("rows", blocks * block_rows), "periods": periods}
    )


def _targets_to_weights(targets: DataFrame, block_rows: int) -> DataFrame:
    blocks = _ceil_div(F.sum("rows"), lit(block_rows))
    return targets.groupBy("source").agg(
        _floor_div(blocks, F.max("periods")).alias("weight")
    )


def _validate_weights(
    weights: DataFrame, block_counts: DataFrame
) -> tuple[DataFrame, int]:
    """Join ``block_counts`` to positive weights and also return their sum, which must not exceed ``MAX_PERIOD``."""
    if dict(weights.dtypes)["weight"] not in ("tinyint", "smallint", "int", "bigint"):
        raise ValueError("weights must be whole numbers, such as parts per thousand")
    positive_weights = weights.filter(col("weight") > 0).groupBy(
        struct("source").alias("source")
    )
    sources = materialize(
        block_counts.join(
            positive_weights.agg(F.sum("weight").alias("weight")), "source"
        )
    )
    period = sources.agg(F.sum("weight")).first()[0] or 0
    if period > MAX_PERIOD:
        raise ValueError(
            f"the weights sum to {period}; scale them down to {MAX_PERIOD} at most"
        )
    return sources, period


def _build_schedule(sources: DataFrame, period: int) -> DataFrame:
    """Build one period of the earliest-deadline-first schedule: an ``offset`` per ``source`` and zero-based ``turn``.

    Whether a block is scheduled ahead of its deadline depends only on the slots since its release. A segment whose
    warm-up covers the longest possible wait therefore yields the same order as a sequential pass from slot 0.
    """
    warmup_slots = period // (sources.agg(F.min("weight")).first()[0] or 1) + 2
    segment_length = max(warmup_slots, _MIN_SEGMENT_LENGTH)

    def assign_slot(state: Column, slot: Column) -> Column:
        def deadline_if_released(block: Column, weight: Column) -> Column:
            return when(
                _release_slot(block, weight, period) <= slot,
                _deadline_slot(block, weight, period),
            )

        def update_state(selected: Column) -> Column:
            served = transform(
                state["served"],
                lambda count, index: count + (index == selected).cast("bigint"),
            )
            block = struct(
                selected.alias("index"), get(state["served"], selected).alias("turn")
            )
            return struct(
                served.alias("served"),
                array_append(state["order"], block).alias("order"),
            )

        deadlines = zip_with(state["served"], "sources.weight", deadline_if_released)
        earliest_index = array_position(deadlines, array_min(deadlines)).cast("int") - 1
        # Wrap the index in a single-element array so it is evaluated once rather than once per source.
        return transform(array(earliest_index), update_state)[0]

    starts = sources.withColumn(
        "start", explode(sequence(lit(0), lit(max(period - 1, 0)), lit(segment_length)))
    )
    # Segments are small but compute-heavy, so set the partition count explicitly instead of relying on data size.
    starts = starts.repartition(SHUFFLE_PARTITIONS.of(sources.sparkSession), "start")
    start = col("start").cast("bigint")
    first = greatest(start - warmup_slots, lit(0))
    last = least(start + segment_length, lit(period)) - 1
    states = starts.withColumn(
        "served", _blocks_scheduled_before(first, period)
    ).groupBy("start")
    segments = states.agg(
        sort_array(collect_list(struct("source", "weight", "served"))).alias("sources")
    )

    state_type = (
        "struct<served: array<bigint>, order: array<struct<index: int, turn: bigint>>>"
    )
    initial_state = struct("sources.served", array()).cast(state_type)
    order = aggregate(sequence(first, last), initial_state, assign_slot)["order"]
    with_source = transform(
        order,
        lambda block: block.withField("source", get("sources", block["index"]).source),
    )
    assignments = segments.select(
        "start", posexplode(with_source).alias("step", "chosen")
    )
    offset = first + col("step")
    return assignments.filter(offset >= start).select(
        "chosen.source", offset.alias("offset"), "chosen.turn"
    )


def _blocks_scheduled_before(slot: Column, period: int) -> Column:
    """Count each source's blocks scheduled before ``slot``: all due blocks, then released ones by earliest deadline."""
    weight = col("weight")
    window = Window.partitionBy("start")
    due = _floor_div(weight * slot, lit(period))
    by_priority = window.orderBy(
        _release_slot(due, weight, period) >= slot,
        _deadline_slot(due, weight, period),
        "source",
    )
    return due + (
        row_number().over(by_priority) <= slot - F.sum(due).over(window)
    ).cast("bigint")


def _release_slot(block: Column, weight: Column, period: int) -> Column:
    return _floor_div(block * period, weight)


def _deadline_slot(block: Column, weight: Column, period: int) -> Column:
    return _ceil_div((block + 1) * period, weight)


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)
