"""Partition a corpus into byte-balanced shards of similar documents, using a k-d tree over their metadata.

Each node is split along its widest dimension at the weighted median, so each child gets bytes in proportion to its
shard count. The medians for a whole level are found together by iteratively refining histograms. Building the tree
never sorts the rows, and only aggregates are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    broadcast,
    coalesce,
    col,
    crc32,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillhouse.functions.vectors import array_literal
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import ScratchSpace, checkpoint

ROW_OVERHEAD_BYTES = 16

# Duplicate texts are co-located if their total size is within this fraction of a shard or the largest document's size.
MAX_GROUP_FRACTION = 0.02

HISTOGRAM_BINS = 1 << 14
MIN_BINS_PER_NODE = 32

# Width of each half of a split key: the coordinate in the high bits and a tie-breaking hash in the low bits.
_KEY_BITS = 31


@dataclass
class Node:
    """A k-d tree node covering shards [`first`, `end`). `bytes_before` is the total size of all preceding shards."""

    first: int
    end: int
    bytes_before: int

    @property
    def middle(self) -> int:
        return (self.first + self.end) // 2


@dataclass
class MedianSearch:
    """Search state for a node's split value between keys `low` and `high`. Points below `low` go to the left child."""

    node: Node
    dimension: int
    low: int
    high: int
    points: int
    wanted_bytes: float
    left_bytes: int = 0
    left_points: int = 0
    cut: int | None = None

    def narrow(self, histogram: Sequence[dict]) -> None:
        """Narrow the range to the bin containing the median, and set `cut` if that bin has a single key."""
        for bin_stats in histogram:
            if self._fits(bin_stats["bytes"], bin_stats["points"]):
                self._take(bin_stats)
                continue
            self.low, self.high = bin_stats["low"], bin_stats["high"]
            if self.low == self.high:
                self.cut = self.low - 1
                if self._fits(bin_stats["bytes"] / 2, bin_stats["points"]):
                    self._take(bin_stats)
                    self.cut = self.low
            return
        self.cut = self.high

    def _fits(self, extra_bytes: float, extra_points: int) -> bool:
        """Check whether the extra bytes and points fit in the left child. Each child needs one point per shard."""
        node = self.node
        num_left = self.left_points + extra_points
        if num_left <= node.middle - node.first:
            return True
        return (
            self.left_bytes + extra_bytes <= self.wanted_bytes
            and self.points - num_left >= node.end - node.middle
        )

    def _take(self, bin_stats: dict) -> None:
        self.left_bytes += bin_stats["bytes"]
        self.left_points += bin_stats["points"]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = (),
    *,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Return a manifest of each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` (0-based index in the shard).

    `shards` defaults to the smallest count that keeps the average shard within `target_bytes`. A row's size is its
    text's UTF-8 byte length plus 16. The tree splits on size and the `dimensions` columns: numeric columns are
    log-scaled with nulls first, and all others are categorical. Shard sizes deviate from the average by at most about
    the largest document's size or `MAX_GROUP_FRACTION`. Rows with null or duplicate ids are retained. The result
    depends on row order only when a row has too many duplicates to co-locate. If there are fewer distinct points than
    shards, the trailing shards are empty.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        features_df = scratch.store(_extract_row_features(docs, dimensions))
        total_bytes, max_size = (
            features_df.agg(F.sum("size"), F.max("size")).fillna(0).first()
        )
        shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
        # Materialise the groups so that their size is known and adaptive query execution can split a skewed join.
        groups_df = scratch.store(
            _group_duplicate_texts(
                features_df, max(max_size, MAX_GROUP_FRACTION * total_bytes / shards)
            )
        )
        keyed_df = checkpoint(
            _with_split_keys(features_df, groups_df, len(dimensions) + 1)
        )
        points_df = scratch.store(
            keyed_df.groupBy("keys").agg(F.sum("size").alias("bytes"))
        )
        levels = _build_tree(points_df, len(dimensions) + 1, shards, total_bytes)
    sharded_df = keyed_df.withColumn("shard", _route_to_shard(levels))
    return _with_slots(sharded_df, shards).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write `slot`, `doc_id` and `text` as Parquet, partitioned by shard. Large shards are split across tasks."""
    texts_df = docs.select(
        struct("doc_id", _text_checksum()).alias("row"), "text"
    ).dropDuplicates(["row"])
    joined_df = manifest.withColumn("row", struct("doc_id", "text_crc32")).join(
        texts_df, "row"
    )
    sorted_df = joined_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.select("shard", "slot", "doc_id", "text").write.partitionBy(
        "shard"
    ).parquet(path)


def _text_checksum() -> Column:
    return crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")


def _extract_row_features(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Extract all the row metadata needed to build the tree, so that `text` is scanned only once."""

    def to_coordinate(col_name: str) -> Column:
        if not isinstance(docs.select(col_name).schema[0].dataType, NumericType):
            return xxhash64(col_name).cast("double")
        scaled = asinh(col(col_name))
        return when(F.abs(scaled) < math.inf, scaled)

    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + ROW_OVERHEAD_BYTES
    coordinates = array(asinh(size), *map(to_coordinate, dimensions)).alias("place")
    digest = xxhash64(text).alias("digest")
    row_id = monotonically_increasing_id().alias("serial")
    return docs.select(
        "doc_id", size.alias("size"), _text_checksum(), digest, row_id, coordinates
    )


def _group_duplicate_texts(df: DataFrame, max_group_bytes: float) -> DataFrame:
    """Group duplicate texts. Groups within the limit get `shared` coordinates; `flooded` means one id exceeds it."""
    size = F.sum("size")
    count = F.count("*").alias("count")
    coordinates = F.min("place")
    return (
        df.groupBy("digest", "doc_id")
        .agg(size.alias("size"), count, coordinates.alias("place"))
        .groupBy("digest")
        .agg(
            F.sum("count").alias("count"),
            when(size <= max_group_bytes, coordinates).alias("shared"),
            (F.max("size") > max_group_bytes).alias("flooded"),
        )
        .filter("count > 1")
        .drop("count")
    )


def _with_split_keys(df: DataFrame, groups_df: DataFrame, num_dims: int) -> DataFrame:
    """Add a split key per dimension. Small duplicate groups share keys; larger ones are salted by doc id or row id."""
    salt = when(col("flooded"), col("serial")).when(
        col("shared").isNull(), col("doc_id")
    )
    tiebreaker = pmod(xxhash64("digest", salt), lit(1 << _KEY_BITS))

    def build_key(dimension: int, low: float | None, high: float | None) -> Column:
        scaled = try_divide(
            coalesce("shared", "place")[dimension] - low, lit(high) - low
        )
        return (
            shiftleft(
                floor(coalesce(scaled, lit(0)) * ((1 << _KEY_BITS) - 1)), _KEY_BITS
            )
            + tiebreaker
        )

    keys = array(
        *map(
            build_key,
            range(num_dims),
            *df.agg(*_bounding_box("place", num_dims)).first(),
        )
    )
    return lookup(df, groups_df, "digest", "left").select(
        "doc_id", "size", "text_crc32", keys.alias("keys")
    )


def _bounding_box(vector_col: str, num_dims: int) -> list[Column]:
    return [
        array(*(agg_fn(col(vector_col)[i]) for i in range(num_dims)))
        for agg_fn in (F.min, F.max)
    ]


def _build_tree(
    points_df: DataFrame, num_dims: int, shards: int, total_bytes: int
) -> list[list[dict | None]]:
    """Build the k-d tree and return each level's splits, indexed by node id (the node's first shard)."""
    levels, nodes = [], [Node(0, shards, 0)]
    while nodes := {node.first: node for node in nodes if node.end - node.first > 1}:
        routed_df = points_df.withColumn("node", _route_to_shard(levels))
        bounds_df = routed_df.groupBy("node").agg(
            F.count("*"), *_bounding_box("keys", num_dims)
        )
        searches = {}
        for node_id, count, lows, highs in bounds_df.collect():
            if node := nodes.get(node_id):
                split_dim = max(range(num_dims), key=lambda i: highs[i] - lows[i])
                # Base the target on the corpus total so that errors from earlier splits do not accumulate.
                left_target = total_bytes * node.middle / shards - node.bytes_before
                searches[node_id] = MedianSearch(
                    node,
                    split_dim,
                    lows[split_dim],
                    highs[split_dim],
                    count,
                    left_target,
                )

        while pending := {
            node_id: search
            for node_id, search in searches.items()
            if search.cut is None
        }:
            for node_id, histogram in groupby(
                _compute_histograms(routed_df, pending, shards), itemgetter("node")
            ):
                pending[node_id].narrow(list(histogram))

        levels.append([None] * shards)
        nodes = []
        for node_id, search in searches.items():
            node = search.node
            levels[-1][node_id] = {
                "dimension": search.dimension,
                "cut": search.cut,
                "right": node.middle,
            }
            nodes.append(Node(node_id, node.middle, node.bytes_before))
            nodes.append(
                Node(node.middle, node.end, node.bytes_before + search.left_bytes)
            )
    return levels


def _compute_histograms(
    routed_df: DataFrame, searches: dict[int, MedianSearch], shards: int
) -> list[dict]:
    """Return the non-empty histogram bins for each search's key range, sorted by node and bin."""
    num_bins = max(HISTOGRAM_BINS // len(searches), MIN_BINS_PER_NODE)
    ranges = [None] * shards
    for node_id, search in searches.items():
        ranges[node_id] = {
            "dimension": search.dimension,
            "low": search.low,
            "high": search.high,
        }
    key_range = get(
        array_literal(ranges, "struct<dimension: int, low: long, high: long>"),
        col("node"),
    )
    key = get("keys", key_range["dimension"])
    bin_index = floor(
        (key - key_range["low"]) / (key_range["high"] - key_range["low"] + 1) * num_bins
    )
    in_range_df = routed_df.filter(key.between(key_range["low"], key_range["high"]))
    histograms_df = in_range_df.groupBy("node", bin_index.alias("bin")).agg(
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        F.sum("bytes").alias("bytes"),
        F.count("*").alias("points"),
    )
    return sorted(histograms_df.toArrow().to_pylist(), key=itemgetter("node", "bin"))


def _route_to_shard(levels: list[list[dict | None]]) -> Column:
    """Traverse the tree using each row's keys and return the first shard of the node reached."""

    def descend(node_id: Column, splits: Column) -> Column:
        split = get(splits, node_id)
        return when(
            get("keys", split["dimension"]) > split["cut"], split["right"]
        ).otherwise(node_id)

    return aggregate(
        array_literal(levels, "array<struct<dimension: int, cut: long, right: int>>"),
        lit(0),
        descend,
    )


def _with_slots(df: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows in parallel across hash buckets, with about eight buckets per shuffle partition."""
    buckets_per_shard = math.ceil(
        8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards
    )
    bucketed_df = df.withColumn(
        "run", pmod(xxhash64("doc_id", "keys"), lit(buckets_per_shard))
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - col(
        "count"
    )
    offsets_df = (
        bucketed_df.groupBy("shard", "run")
        .count()
        .select("shard", "run", offset.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size")
    )
    slot = (col("start") + row_number - 1).alias("slot")
    return bucketed_df.join(broadcast(offsets_df), ["shard", "run"]).select(
        *df.columns, slot
    )
