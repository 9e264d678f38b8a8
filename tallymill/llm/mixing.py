"""Mix sources to target weights, interleaving them so the weights hold throughout the output.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The mix is a
sequence of slots, one per block. Each slot is assigned to the source whose cumulative weight range
contains the slot's van der Corput point, and a source's n-th slot holds its n-th block.

Only ids and sizes are shuffled. Neither a source's documents nor the list of sources is ever
collected to the driver or into a single partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import sum_columns
from tallymill.functions.numbers import finite_or_null, floor_div, or_zero
from tallymill.operators.ordering import POSITION, order_rows
from tallymill.operators.reshape import merge_summaries
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize
from tallymill.session import get_shuffle_partitions

_POINTS_PER_ROW = 65_536


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix.

    - `documents`: `row_no` (unique), `doc_id`, `source` and `size` of every input row.
    - `sources`: each `source` with its `source_size`, `weight` and `target`.
    - `spans`: the mix itself. Each row maps `length` tokens of a document (`row_no`, `doc_id`,
      `source`), beginning at token `start`, to `offset` in the block of `slot`. `epoch` is the
      zero-based pass over the source.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with its source's size and target, and tokens sampled (`taken`)."""
        doc_usage = self.spans.groupBy("row_no").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        targets = self.sources.select("source", "source_size", "target")
        return (
            skew_join(self.documents, targets, ["source"], nulls_match=True)
            .join(doc_usage, "row_no", "left")
            .withColumn("taken", or_zero("taken"))
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "first_slot",
            )
        )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    ordered = order_rows(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col(POSITION) - 1) % len(weight_cycle)).cast("int")
    return ordered.rows.select(
        "source", F.lit(list(weight_cycle))[weight_index].alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_size: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `volume` times the total size of `documents` (`doc_id` and `source` rows).

    `size` is a row's token count in any unit, and `weights` has a `weight` for each `source`.
    Targets are capped at `max_epochs` times the source size; the excess is redistributed by weight.
    Each source contributes exactly its rounded target, so its last block and last document may be
    partial. Each epoch samples without replacement. The result is deterministic for a given seed.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    those with multiple weights use the largest. Rows with a null or negative size count as 0 and
    are never sampled. Rows with null or duplicate ids are separate documents. Empty input returns
    an empty mix, and other columns are ignored.
    """
    if volume < 0 or max_epochs < 1 or block_size < 1:
        raise ValueError(
            "volume must not be negative, and max_epochs and block_size be positive"
        )
    doc_sizes = documents.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        "source",
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = _plan_sources(doc_sizes, weights, volume, max_epochs, block_size)
    blocks = _build_shuffled_blocks(doc_sizes, sources, block_size, seed)
    # Force a sort-merge join: the planner estimates the schedule to be as small as the list of
    # sources and would otherwise broadcast it.
    spans = blocks.join(
        _schedule_blocks(sources).hint("merge"), ["source_no", "block"]
    ).select("slot", "offset", "row_no", "doc_id", "source", "epoch", "start", "length")
    return MixPlan(
        doc_sizes, sources.select("source", "source_size", "weight", "target"), spans
    )


def _plan_sources(
    doc_sizes: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: int,
    block_size: int,
) -> DataFrame:
    """Compute each source's target, point range and offset range in the shuffled token stream."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(
        "source", finite_or_null(F.col("weight").cast("double")).alias("weight")
    )
    weighted_sources = (
        merge_summaries(source_sizes, weights, on=["source"])
        .filter(F.col("source_size").isNotNull())
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        .withColumn("ceiling", F.col("source_size") * max_epochs)
    )
    ordered = order_rows(weighted_sources, [F.asc_nulls_last("source")])
    target = F.least(
        F.col("weight") * _tokens_per_weight(ordered.rows, volume), "ceiling"
    )
    quota = F.round(target).cast("long")
    allocation_cols = {
        "target": target,
        "quota": quota,
        "blocks": floor_div(quota + block_size - 1, block_size),
        "epochs": or_zero(F.ceil(F.try_divide(quota, F.col("source_size")))),
    }
    stream_size = F.col("epochs") * F.col("source_size")
    running_totals = ordered.transform(
        lambda df: df.withColumns(allocation_cols)
    ).running(end_point=("sum", "blocks"), stream_end=("sum", stream_size))
    offset_cols = {
        "source_no": F.col(POSITION),
        "first_point": F.col("end_point") - F.col("blocks"),
        "stream_start": F.col("stream_end") - stream_size,
    }
    return materialize(
        running_totals.rows.withColumns(offset_cols).drop(POSITION), "sources"
    )


def _tokens_per_weight(sources: DataFrame, volume: float) -> float:
    """Compute tokens per unit weight by water-filling until no more sources reach their cap."""
    rate = 0.0
    while True:
        is_capped = F.col("ceiling") <= F.col("weight") * rate
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            or_zero(F.sum(F.when(is_capped, F.col("ceiling")))),
            # Sum as decimals so the result does not depend on row order.
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))),
        ).first()
        next_rate = (
            (volume * total_tokens - capped_tokens) / float(uncapped_weight)
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _build_shuffled_blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Return the shuffled document spans that fill each source's blocks, up to its quota."""
    active_sources = sources.filter(F.col("quota") > 0)
    active_sources = active_sources.select(
        "source", "source_no", "quota", "epochs", "stream_start"
    )
    doc_epochs = (
        skew_join(
            doc_sizes.filter(F.col("size") > 0),
            active_sources,
            ["source"],
            "inner",
            nulls_match=True,
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "size"))
    )
    shuffled = order_rows(
        doc_epochs, ["source_no", "epoch", "draw", "doc_id", "size", "row_no"]
    )
    doc_end = F.col("total") - F.col("stream_start")
    doc_ranges = (
        shuffled.running(total=("sum", "size"))
        .rows.withColumns(
            {"begin": doc_end - F.col("size"), "end": F.least(doc_end, "quota")}
        )
        .filter(F.col("begin") < F.col("end"))
    )
    block_ids = F.sequence(
        floor_div("begin", block_size), floor_div(F.col("end") - 1, block_size)
    )
    block_begin = F.col("block") * block_size
    span_begin = F.greatest("begin", block_begin)
    return doc_ranges.withColumn("block", F.explode(block_ids)).withColumns(
        {
            "start": span_begin - F.col("begin"),
            "offset": span_begin - block_begin,
            "length": F.least("end", block_begin + block_size) - span_begin,
        }
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a `source_no` and `block` to each `slot`, numbering slots consecutively from 0.

    Scaled by 2^n_bits, the van der Corput sequence visits every point below 2^n_bits once, so each
    source gets exactly one slot per point in its range. Points beyond the last source are skipped.
    A slot's rank within its source is computed directly to avoid sorting a skewed source's slots.
    """
    total_blocks = sources.agg(or_zero(F.sum("blocks"))).first()[0]
    n_bits = max(1, (total_blocks - 1).bit_length())
    last_point = F.col("end_point") - 1
    run_end = F.least(F.col("run") + _POINTS_PER_ROW - 1, last_point)
    points = (
        sources.filter(F.col("blocks") > 0)
        .withColumn(
            "run",
            F.explode(F.sequence("first_point", last_point, F.lit(_POINTS_PER_ROW))),
        )
        .repartition(get_shuffle_partitions(sources.sparkSession), "run")
        .withColumn("point", F.explode(F.sequence("run", run_end)))
        .withColumn("step", _reverse_bits(F.col("point"), n_bits))
    )

    def count_visited_below(limit: Column) -> Column:
        return _count_earlier_points_below(limit, F.col("step"), F.col("point"), n_bits)

    return points.select(
        count_visited_below(F.lit(total_blocks)).alias("slot"),
        "source_no",
        (
            count_visited_below(F.col("end_point"))
            - count_visited_below(F.col("first_point"))
        ).alias("block"),
    )


def _reverse_bits(number: Column, n_bits: int) -> Column:
    """Reverse the lowest `n_bits` bits of `number`, mapping steps to points and vice versa."""
    return sum_columns(
        F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), n_bits - 1 - bit)
        for bit in range(n_bits)
    )


def _count_earlier_points_below(
    limit: Column, step: Column, point: Column, n_bits: int
) -> Column:
    """Count the points below `limit` visited before `step`, where `point` is the point at `step`.

    Each set bit of `step` represents 2^bit earlier steps, whose points form an evenly spaced grid.
    """
    counts = []
    for bit in range(n_bits):
        spacing = 1 << (n_bits - bit)
        origin = point.bitwiseAND(spacing // 2 - 1)
        n_grid_points = F.shiftright(limit - origin + (spacing - 1), n_bits - bit)
        counts.append(F.shiftright(step, bit).bitwiseAND(1) * n_grid_points)
    return sum_columns(counts)
