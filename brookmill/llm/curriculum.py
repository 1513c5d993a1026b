"""Mix data sources using target weights that change during training. Only SQL functions are used.

Training time runs from 0 to 1. The integral of a source's weight up to a given time is its cumulative token demand.
Its documents are laid out in shuffled order, repeated each epoch, and each is positioned at the time when demand
reaches its midpoint. Sorting by position produces a stream whose mixture tracks the weights throughout training.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.llm.frames import (
    SOURCE_KEY,
    deduplicate_by_id,
    compute_cumulative_offsets,
    uniform,
    with_decisions,
)
from brookmill.session import materialize, materialize_with_count
from brookmill.skew import repartition_small_input, lookup_join
from brookmill.sqltext import quote_all

WORD_COUNT = r"nvl(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0)"
MAX_BROADCAST_FILES = 2_000_000


class Curriculum:
    """A data mixture sampled from `docs`, which needs `doc_id`, `source` and the columns in the SQL expression `size`.

    `schedules` has `source` and `weights`, an array of weights at evenly spaced times from the start of training to
    the end, linearly interpolated. A single value is a constant weight. A total of `budget` times the corpus size is
    allocated to sources in proportion to their mean weights. Each source is capped at `max_epochs` times its own
    size, and the excess is redistributed to the others. Documents are never split, so each source is within half a
    document of its target.

    The mixture depends only on IDs, sources, sizes and `seed`. Null is treated as a regular source. Sources without
    a schedule are not sampled; if a source has several schedules, the greatest is used. Null or negative weights and
    sizes count as 0, and documents of size 0 are never sampled. IDs are handled by `deduplicate_by_id`. Empty input
    produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedules: DataFrame,
        *,
        budget: float = 1.0,
        max_epochs: int = 4,
        size: str = WORD_COUNT,
        seed: int = 0,
    ):
        if budget < 0 or max_epochs < 1:
            raise ValueError(
                "The budget cannot be negative, and at least one epoch must be allowed."
            )
        self._docs = deduplicate_by_id(docs)
        sizes_df = repartition_small_input(self._docs).selectExpr(
            "doc_id",
            f"{SOURCE_KEY} AS stratum",
            f"{uniform(seed, 'doc_id')} AS fraction",
            f"greatest(CAST({size} AS BIGINT), 0) AS size",
        )
        offsets_df = materialize(compute_cumulative_offsets(sizes_df))
        sources_df = (
            offsets_df.select("stratum", "total")
            .distinct()
            .join(_integrate_schedules(schedules), "stratum", "left")
        )
        targets_df = _with_targets(
            materialize(sources_df.fillna({"weight": 0})), budget, max_epochs
        ).drop("total")

        midpoints = f"transform(sequence(0, {max_epochs - 1}), epoch -> epoch * total + offset + size / 2)"
        sampled = f"filter({midpoints}, middle -> size > 0 AND middle < target)"
        self._plan = lookup_join(
            offsets_df, targets_df, ["stratum"], "inner"
        ).selectExpr(
            "doc_id",
            "size",
            "total AS source_size",
            "target",
            f"size * cardinality({sampled}) AS taken",
            f"transform({sampled}, middle -> {_inverse_demand_sql('(middle / target * weight)')}) AS positions",
        )

    def plan(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, source `target`, `taken` and training `positions`."""
        return self._plan

    def stream(self) -> DataFrame:
        """Return the sampled documents in training order, one row per sample, adding or replacing `epoch` and `position`.

        Ties on position are broken by ascending document ID.
        """
        samples_df = self._plan.selectExpr(
            "doc_id", "posexplode(positions) AS (epoch, position)"
        )
        return with_decisions(self._docs, samples_df).orderBy(
            "position", "doc_id", "epoch"
        )


def with_stored_position(docs: DataFrame) -> DataFrame:
    """Append each row's relative position in the Parquet dataset as `position`, replacing any column of that name.

    A sorted write numbers its files in order, so this recovers the order (scaled from 0 to 1) of a stream stored
    without positions, regardless of how Spark splits or coalesces the files on read. Duplicate rows get distinct
    positions. Rows not read from Parquet files have no order and all get position 0.
    """
    base_df = docs.drop("position")
    try:
        metadata = docs.metadataColumn("_metadata")
        indexed_df = docs.select(
            F.struct(*quote_all(base_df.columns)).alias("row"),
            F.xxhash64(metadata["file_path"]).alias("file"),
            metadata["file_name"].alias("name"),
            metadata["row_index"].alias("row_index"),
        )
    except AnalysisException:
        return base_df.withColumn("position", F.lit(0.0))
    # Part numbers can exceed five digits, so sort by file name length first.
    files_df, num_files = materialize_with_count(
        indexed_df.groupBy("file", "name")
        .agg(F.expr("max(row_index) + 1 AS extent"))
        .selectExpr(
            "file",
            "sum(extent) OVER (ORDER BY length(name), name, file) - extent AS origin",
            "sum(extent) OVER () AS total",
        )
    )
    if num_files <= MAX_BROADCAST_FILES:
        indexed_df = indexed_df.join(F.broadcast(files_df), "file")
    else:
        indexed_df = lookup_join(indexed_df, files_df, ["file"], "inner")
    return indexed_df.selectExpr(
        "row.*", "(origin + row_index + 0.5D) / total AS position"
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each stratum's schedule `knots`, the cumulative `demand` at each knot and the mean `weight`."""
    weights = (
        "transform(weights, value -> greatest(nanvl(CAST(value AS DOUBLE), 0), 0))"
    )
    trapezoid = "(knots[step - 1] + knots[step]) / 2 / steps"
    demand = f"aggregate(sequence(1, steps), array(0D), (sums, step) -> sums || array(sums[step - 1] + {trapezoid}))"
    return (
        schedules.filter("cardinality(weights) > 0")
        .groupBy(F.expr(f"{SOURCE_KEY} AS stratum"))
        .agg(F.expr(f"max({weights}) AS knots"))
        .selectExpr(
            "stratum", "IF(cardinality(knots) = 1, knots || knots, knots) AS knots"
        )
        .selectExpr("*", "cardinality(knots) - 1 AS steps")
        .selectExpr("*", f"{demand} AS demand")
        .selectExpr("*", "demand[steps] AS weight")
    )


def _inverse_demand_sql(amount: str) -> str:
    """Build SQL for the time at which a source's cumulative demand, which is piecewise quadratic, reaches `amount`."""
    step = (
        f"least(cardinality(filter(demand, reached -> reached <= {amount})), steps) - 1"
    )
    residual = f"({amount} - demand[{step}]) * steps"
    left_weight = f"knots[{step}]"
    right_weight = f"knots[{step} + 1]"
    root = f"sqrt(greatest({left_weight} * {left_weight} + 2 * ({right_weight} - {left_weight}) * {residual}, 0))"
    return (
        f"({step} + nvl(try_divide(2 * {residual}, {left_weight} + {root}), 0)) / steps"
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` by water-filling: raise the size per unit weight until no more sources are capped."""
    capacity = F.col("total") * max_epochs
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= F.col("weight") * scale
        # Use decimals so the result does not depend on summation order.
        uncapped_weight = F.when(~is_capped, F.col("weight")).cast("DECIMAL(38, 18)")
        corpus_size, num_capped, capped_size, weight_sum = sources_df.agg(
            F.sum("total"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(uncapped_weight),
        ).first()
        if not weight_sum or num_capped == prev_num_capped:
            return sources_df.withColumn(
                "target", F.least(capacity.cast("double"), F.col("weight") * scale)
            )
        scale = max(
            scale, (budget * corpus_size - (capped_size or 0)) / float(weight_sum)
        )
        prev_num_capped = num_capped
