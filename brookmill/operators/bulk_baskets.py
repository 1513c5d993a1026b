"""Co-occurrence counts for baskets that are too large to explode into pairs.

Items that appear in exactly the same baskets form an equivalence class, so even a basket with a third of all rows
reduces to a few classes. Classes are split into blocks, and each task counts a pair of blocks in a fixed-size matrix
tile and emits only the requested results. Runtime is still quadratic in the number of overlapping classes, but the
pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.operators.ordered import number_rows
from brookmill.operators.picking import top_per_group
from brookmill.session import materialize
from brookmill.skew import lookup_join

BLOCK_CLASSES = 1024

# Maps a tile's counts, its column class sizes and a mask of requested cells to the output values.
_TileSummary = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class BulkBaskets:
    """Co-occurrence queries over large baskets. `lines` must contain distinct rows of `basket` and `item`."""

    def __init__(self, lines: DataFrame, block_classes: int = BLOCK_CLASSES):
        self._block = block_classes
        # Group items into classes by a 128-bit fingerprint of their baskets. Classes are numbered by smallest item.
        fingerprint = "struct(bit_xor(xxhash64(1, basket)), bit_xor(xxhash64(2, basket))) AS fingerprint"
        items = lines.groupBy("item").agg(F.expr(fingerprint))
        classes = items.groupBy("fingerprint").agg(
            F.expr("min(item) AS first_item"), F.expr("count(1) AS size")
        )
        numbered_classes = number_rows(classes, ["first_item"], "class")
        item_classes = materialize(
            lookup_join(items, numbered_classes, ["fingerprint"], "inner")
        )
        self._class_of = item_classes.select("item", "class")

        parts = (
            lookup_join(
                lines, item_classes.filter("item = first_item"), ["item"], "inner"
            )
            .groupBy("basket", F.expr(f"class DIV {block_classes} AS block"))
            .agg(
                F.expr(
                    f"collect_list(struct(class % {block_classes} AS slot, size)) AS members"
                )
            )
        )
        blocks = parts.groupBy("basket").agg(F.expr("collect_list(block) AS blocks"))
        parts = materialize(parts.join(blocks, "basket").repartition("basket", "block"))
        rows = parts.selectExpr(
            "basket",
            "block row_block",
            "explode(blocks) column_block",
            "members.slot rows",
        )
        columns = parts.selectExpr(
            "basket",
            "explode(blocks) row_block",
            "block column_block",
            "members.slot columns",
            "members.size sizes",
        )
        self._tile_parts = rows.join(
            columns, ["basket", "row_block", "column_block"]
        ).drop("basket")

    def strongest(self, k: int) -> DataFrame:
        """Return the top `k` `other` items per `item` by co-occurrence count (`together`), possibly including itself.

        Ties go to the smaller item, so only the first `k` members of the top `k` classes need to be considered.
        """

        def keep_top_k_per_row(counts: np.ndarray, *_: np.ndarray) -> np.ndarray:
            sort_keys = counts * len(counts) - np.arange(len(counts))
            limit = min(k, len(counts))
            return counts * (
                sort_keys >= np.partition(sort_keys, -limit, axis=1)[:, -limit, None]
            )

        top_classes = top_per_group(
            self._summarize_tiles(keep_top_k_per_row),
            ["class"],
            "value DESC, other_class",
            k,
        )
        members = top_per_group(
            self._class_of.toDF("other", "other_class"), ["other_class"], "other", k
        )
        pairs = lookup_join(
            materialize(top_classes.drop("place")),
            members.drop("place"),
            ["other_class"],
            "inner",
        )
        top_k = materialize(top_per_group(pairs, ["class"], "value DESC, other", k))
        return lookup_join(self._class_of, top_k, ["class"], "inner").selectExpr(
            "item", "other", "value AS together"
        )

    def reach(self) -> DataFrame:
        """Return the `reach` of each `item`: the number of distinct items it co-occurs with, including itself."""
        per_tile = self._summarize_tiles(
            lambda counts, sizes, _: ((counts > 0) @ sizes)[:, None]
        )
        per_class = materialize(
            per_tile.groupBy("class").agg(F.expr("sum(value) AS reach"))
        )
        return lookup_join(self._class_of, per_class, ["class"], "inner").select(
            "item", "reach"
        )

    def among_items(self, pairs: DataFrame) -> DataFrame:
        """Filter to pairs whose `item` and `other` each appear in a bulk basket. No other pair can co-occur in one."""
        for join_key in ("item", "other"):
            pairs = lookup_join(
                pairs,
                self._class_of.selectExpr(f"item AS {join_key}"),
                [join_key],
                "left_semi",
            )
        return pairs

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add `in_bulk`, the number of bulk baskets that contain both `item` and `other`."""
        class_pairs = lookup_join(pairs, self._class_of, ["item"])
        class_pairs = materialize(
            lookup_join(
                class_pairs, self._class_of.toDF("other", "other_class"), ["other"]
            )
        )
        requests = (
            class_pairs.dropna(subset=["class", "other_class"])
            .groupBy("class", F.expr(f"other_class DIV {self._block} AS column_block"))
            .agg(F.expr(f"collect_set(other_class % {self._block}) AS columns"))
            .selectExpr(
                "*",
                f"class DIV {self._block} AS row_block",
                f"array(class % {self._block}) AS rows",
            )
            .drop("class")
        )
        pair_counts = self._summarize_tiles(
            lambda counts, _, is_requested: counts * is_requested, requests
        )
        joined = lookup_join(class_pairs, pair_counts, ["class", "other_class"])
        return joined.selectExpr(*pairs.columns, "nvl(value, 0) AS in_bulk")

    def _summarize_tiles(
        self, summarize: _TileSummary, requests: DataFrame | None = None
    ) -> DataFrame:
        """Apply `summarize` to each tile and return the nonzero cells as `class`, `other_class` and `value`."""
        block_size = self._block

        def count_tile(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((block_size, block_size), np.int64)
            sizes = np.zeros(block_size, np.int64)
            is_requested = np.zeros((block_size, block_size), bool)
            for batch in batches:
                for rows, columns, column_sizes in zip(
                    batch["rows"], batch["columns"], batch["sizes"], strict=True
                ):
                    cells = np.ix_(rows.values.to_numpy(), columns.values.to_numpy())
                    if column_sizes.is_valid:
                        counts[cells] += 1
                        sizes[cells[1]] = column_sizes.values.to_numpy()
                    else:
                        is_requested[cells] = True
            values = summarize(counts, sizes, is_requested)
            rows, columns = np.nonzero(values)
            row_offset, column_offset = (
                block_size * block_index.as_py() for block_index in key
            )
            yield pa.record_batch(
                {
                    "class": row_offset + rows,
                    "other_class": column_offset + columns,
                    "value": values[rows, columns],
                }
            )

        df = (
            self._tile_parts
            if requests is None
            else self._tile_parts.unionByName(requests, allowMissingColumns=True)
        )
        tiles = df.groupBy("row_block", "column_block")
        return tiles.applyInArrow(
            count_tile, "class BIGINT, other_class BIGINT, value BIGINT"
        )
