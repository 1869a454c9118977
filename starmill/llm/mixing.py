"""Interleave sources in given proportions using Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

A source with weight w is split into blocks. Block k is released at slot floor(k / w) and is due before slot
ceil((k + 1) / w). Each slot is assigned to the released block with the earliest deadline. After t slots, the
number of blocks scheduled for the source is strictly between w * t - 1 and w * t + 1.

With integer shares, the schedule repeats with a period equal to their sum. One period is therefore computed once,
and each block's slot is derived from it arithmetically. Only built-in Spark functions are used.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.constants import collection_literal
from starmill.llm.documents import unique_column_name
from starmill.llm.expressions import bind, indices
from starmill.session import shuffle_partitions
from starmill.sources.scratch import materialize

Shares = Mapping[str | None, int]

# Limits on the mixture configuration, which bound the size of the broadcast source table.
MAX_SOURCES = 4_096
MAX_PERIOD = 32_768
# Explode each row's epochs in batches of this size so that arrays do not grow with the stream length.
_EPOCHS_PER_RUN = 4_096


def compute_temperature_shares(
    docs: DataFrame,
    exponent: float = 0.7,
    size: Column | None = None,
    resolution: int = 2_000,
) -> dict[str | None, int]:
    """Compute shares proportional to each `source`'s size raised to `exponent`: 1 keeps proportions, 0 is uniform.

    Shares sum to approximately `resolution`, and each is at least 1. Null is treated as a separate source.
    """
    totals = docs.groupBy("source").agg(F.sum(_row_size(size))).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mixture can have {MAX_SOURCES} sources at most; group them first"
        )
    weight_sum = math.fsum(total**exponent for _, total in totals)
    return {
        source: max(1, round(resolution * total**exponent / weight_sum))
        for source, total in totals
    }


def mix_sources(
    docs: DataFrame,
    shares: Shares,
    size: Column | None = None,
    block_size: int = 1,
    max_epochs: int | None = None,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Schedule rows into a stream that gives each `source` its share. Order the result by `slot`, then `position`.

    Each source's rows are shuffled using `seed` and positioned by cumulative `size` (1 by default, or e.g. a token
    count). Null sizes and sizes below 1 count as 1. Each row belongs to the block of length `block_size` containing
    its `position`, and gets that block's `slot`, `release` and `deadline`, plus the source's `target_weight`.

    The stream has `slots` slots, or by default runs until every row has been read. An exhausted source restarts
    with a new `epoch` as often as its share requires. If `max_epochs` is set, it stops after that many epochs,
    leaving its remaining slots empty and falling short of its `target_weight`.
    Duplicate rows are scheduled separately. Sources without a positive share are excluded; the key None matches null.
    """
    offset_col = unique_column_name(docs, "place")
    plan_col = unique_column_name(docs, "plan")
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    # Shard each source across all tasks to avoid skew. Shards are ranges of the sort key, so they preserve the order.
    shard_bits = shuffle_partitions(docs.sparkSession).bit_length()
    shard_key = F.struct(
        "source", F.shiftright(sort_key, 64 - shard_bits).alias("number")
    )
    shards = materialize(
        _compute_shard_offsets(
            docs.select(shard_key.alias("lane"), _row_size(size).alias("size"))
        )
    )
    sources = materialize(_plan_sources(shards, shares, block_size, max_epochs, slots))

    shard_window = (
        Window.partitionBy(plan_col)
        .orderBy(sort_key, _row_size(size))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = docs.withColumn(plan_col, shard_key).withColumn(
        offset_col, F.zeroifnull(F.sum(_row_size(size)).over(shard_window))
    )
    with_offsets = with_offsets.join(
        shards, with_offsets[plan_col] == shards.lane
    ).withColumn(offset_col, with_offsets[offset_col] + shards.start)
    with_offsets = with_offsets.drop(plan_col, shards.lane, shards.start, shards.size)
    plans = F.broadcast(sources.select(F.struct("*").alias(plan_col)))
    with_plans = with_offsets.join(
        plans, F.col("source").eqNullSafe(F.col(plan_col).source)
    )

    source = F.col(plan_col)
    offset = F.col(offset_col)
    stride = source.total * _EPOCHS_PER_RUN
    batch_starts = F.when(
        offset < source.reach, F.sequence(offset, source.reach - 1, stride)
    )
    positions = F.sequence(
        offset, F.least(offset + stride, source.reach) - 1, source.total
    )
    repeated = with_plans.withColumn(offset_col, F.explode(batch_starts)).withColumn(
        "position", F.explode(positions)
    )
    return repeated.withColumns(
        _schedule_columns(source, F.col("position"), block_size)
    ).drop(offset_col, plan_col)


def _row_size(size: Column | None) -> Column:
    return (F.lit(1) if size is None else F.greatest(size, F.lit(1))).cast("long")


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)


def _compute_shard_offsets(row_sizes: DataFrame) -> DataFrame:
    """Return each shard's total `size` and its `start` offset within its source."""
    preceding_shards = (
        Window.partitionBy("lane.source")
        .orderBy("lane.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = row_sizes.groupBy("lane").agg(F.sum("size").alias("size"))
    return totals.withColumn(
        "start", F.zeroifnull(F.sum("size").over(preceding_shards))
    )


def _build_period_schedule(spark: SparkSession, shares: Shares) -> DataFrame:
    """Return each source's `share` of the `period` and its assigned slots within that period (`turns`)."""
    names = sorted(
        (name for name, share in shares.items() if share > 0),
        key=lambda name: (name is None, name),
    )
    divisor = math.gcd(*(shares[name] for name in names))
    reduced_shares = [shares[name] // divisor for name in names]
    period = sum(reduced_shares)
    if len(names) > MAX_SOURCES or period > MAX_PERIOD:
        raise ValueError(
            f"a mixture can have {MAX_SOURCES} sources at most, with shares that add up to {MAX_PERIOD}"
        )
    share_array = collection_literal(reduced_shares, "array<bigint>")

    def schedule_slot(state: Column, slot: Column) -> Column:
        def compute_priority(n_scheduled: Column, source: Column) -> Column:
            deadline = _ceil_div((n_scheduled + 1) * period, share_array[source])
            is_released = _floor_div(n_scheduled * period, share_array[source]) <= slot
            return F.when(
                is_released,
                F.struct(deadline.alias("deadline"), source.alias("source")),
            )

        def assign_slot(source: Column) -> Column:
            scheduled_counts = F.transform(
                state.served, lambda count, i: count + (i == source).cast("long")
            )
            return F.struct(
                scheduled_counts.alias("served"),
                F.array_append(state.order, source).alias("order"),
            )

        return bind(
            F.array_min(F.transform(state.served, compute_priority)).source, assign_slot
        )

    initial_state = collection_literal(
        {"served": [0] * len(names), "order": []},
        "served array<bigint>, order array<int>",
    )
    schedule = F.aggregate(indices(F.lit(period)), initial_state, schedule_slot).order
    slots = spark.range(1).select(F.posexplode(schedule).alias("slot", "number"))
    return slots.groupBy(
        collection_literal(names, "array<string>")[F.col("number")].alias("source")
    ).agg(
        F.sort_array(F.collect_list("slot")).alias("turns"),
        F.count("*").alias("share"),
        F.lit(period).cast("long").alias("period"),
    )


def _plan_sources(
    shards: DataFrame,
    shares: Shares,
    block_size: int,
    max_epochs: int | None,
    slots: int | None,
) -> DataFrame:
    """Extend `_build_period_schedule` with each source's `total` size and exclusive end position (`reach`)."""
    totals = shards.groupBy(F.col("lane.source").alias("name")).agg(
        F.sum("size").alias("total")
    )
    sources = _build_period_schedule(shards.sparkSession, shares).join(
        totals, F.col("source").eqNullSafe(F.col("name"))
    )
    source = F.struct("turns", "share", "period")
    if slots is None:
        sources = materialize(sources)
        slots = (
            sources.agg(
                F.max(_slot(source, _floor_div(F.col("total") - 1, block_size)) + 1)
            ).first()[0]
            or 0
        )

    n_slots = F.lit(slots).cast("long")
    remainder_blocks = F.size(
        F.filter("turns", lambda slot: slot < n_slots % source.period)
    )
    n_blocks = _floor_div(n_slots, source.period) * source.share + remainder_blocks
    scheduled_size = n_blocks * block_size
    end_position = (
        scheduled_size
        if max_epochs is None
        else F.least(scheduled_size, F.col("total") * max_epochs)
    )
    return sources.drop("name").withColumn("reach", end_position)


def _slot(source: Column, block: Column) -> Column:
    return (
        _floor_div(block, source.share) * source.period
        + source.turns[block % source.share]
    )


def _schedule_columns(
    source: Column, position: Column, block_size: int
) -> dict[str, Column]:
    block = _floor_div(position, block_size)
    return {
        "epoch": _floor_div(position, source.total),
        "target_weight": source.share / source.period,
        "release": _floor_div(block * source.period, source.share),
        "deadline": _ceil_div((block + 1) * source.period, source.share),
        "slot": _slot(source, block),
    }
