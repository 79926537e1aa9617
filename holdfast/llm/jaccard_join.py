"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

1. Texts with identical shingle sets are deduplicated.
2. A tree over the whole corpus would not fit in one task, so each set is assigned to a cluster by the most
   frequent of its rarest shingles. A set is compared only with clusters that share one of its rarest
   shingles, which introduces no false negatives.
3. Cluster pairs are split into tiles of bounded size. One side's count vectors are indexed in an R-tree, and
   the other side probes it using the sum of element-wise minima as an upper bound on the overlap.
4. Texts are fetched only for the remaining candidate pairs, and their exact overlap is computed.
5. Tiles return one row per linked text rather than per pair, and connected components merges the results.

A very large cluster of near-duplicates is first compared with a tile-sized sample of its own members. Members
connected in this pass are not compared with each other again, so the cost is linear rather than quadratic.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import column_to_numpy
from holdfast.llm.components import (
    connected_components,
    local_connected_components,
    with_copies,
)
from holdfast.llm.count_tree import CountTree, to_count_matrix, meets_jaccard_threshold
from holdfast.llm.frames import attach, row_locator, resample_rows
from holdfast.llm.shingles import distinct, shingle_hashes, build_sketches
from holdfast.llm.tiles import TILE_CHUNK_COLUMNS, tiled
from holdfast.operators.joins import lookup_join
from holdfast.operators.skew import detect_hot_keys
from holdfast.sources.scratch import Store, materialize, workspace

# A text occupies one tile slot per this many shingles.
_SHINGLES_PER_SLOT = 4096
# Clusters spanning more tile chunks than this are first connected through a few pivot members.
_HOT_GROUP_CHUNKS = 4
_MATRIX_COLUMNS = 8192
_CLUSTER_PAIR_KEYS = ("left_cluster", "right_cluster")

# Joins the text column onto materialized locators.
_Fetch = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased; shingles are compared by 64-bit hash. A text
    shorter than ``width`` words has one shingle. Null and blank texts never match, and long texts are not
    truncated. Every row is a document, so duplicate rows match each other, and ids may be duplicated or null.
    Other columns are ignored, and empty input produces an empty result.

    Two settings affect performance only. ``tile_texts`` is the number of texts on each side of a tile.
    Shingle frequencies are estimated in 2 ** ``rarity_bits`` hash buckets, at 8 bytes each per task; more
    buckets help distinguish moderately common shingles from rare ones in a larger corpus.
    """

    width: int = 5
    threshold: float = 0.8
    id_column: str = "doc_id"
    text_column: str = "text"
    tile_texts: int = 256
    rarity_bits: int = 20

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1."
            )

    def groups(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

        ``component_id`` is the smallest non-null id in the connected component. ``count_links`` adds
        ``n_links``, the number of other rows directly linked to this one. This requires verifying every link,
        which takes quadratic time in a group of near-duplicates.
        """
        link_columns = ["n_links"] if count_links else []
        return self._grouped(docs, count_links).select(
            F.col("locator.id").alias(self.id_column),
            F.col("size").alias("n_shingles"),
            F.col("leader.id").alias("component_id"),
            "component_size",
            *link_columns,
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one full row per component, choosing the smallest id and breaking ties by smallest text hash."""
        copies = F.max(F.col("locator") == F.col("leader")).cast("long")
        return resample_rows(
            docs, self._locator, self._grouped(docs, count_links=False), copies
        )

    @property
    def _locator(self) -> Column:
        return row_locator(self.id_column, self.text_column)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _grouped(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return each row's ``locator`` and ``size``, with its component's representative (``leader``) and size."""
        texts = docs.select(
            self._locator.alias("locator"), F.col(self.text_column).alias("text")
        )
        with workspace() as store:
            sketches = build_sketches(texts, self.width, self._ratio, self.rarity_bits)
            sketches = store(
                sketches.withColumn("row", F.monotonically_increasing_id()), "sketches"
            )
            rows = with_copies(sketches, store)
            shingle_sets = rows.filter(
                (F.col("row") == F.col("node")) & (F.col("size") > 0)
            )
            links = self._links(
                shingle_sets,
                partial(attach, texts, on="locator", like=sketches),
                count_links,
                store,
            )

            rows = rows.select("locator", "size", "node", "copies")
            if count_links:
                match_counts = store(
                    links.groupBy("node").agg(F.sum("partners").alias("partners")),
                    "partners",
                )
                n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
                rows = attach(rows, match_counts, "node", "left").withColumn(
                    "n_links", n_links
                )
            rows = attach(rows, connected_components(links, store), "node", "left")
            rows = rows.withColumn("component", F.coalesce("component", "node"))
            return materialize(_with_representatives(rows, store), "text-groups")

    def _links(
        self,
        shingle_sets: DataFrame,
        fetch_texts: _Fetch,
        count_links: bool,
        store: Store,
    ) -> DataFrame:
        """Return edges (``node``, ``other``, ``partners``) that connect all matching sets."""
        postings = store(self._shared_postings(shingle_sets), "postings")
        anchors = postings.groupBy("node", "size").agg(
            F.max(F.struct("sets", "shingle")).alias("anchor"),
            F.sum(F.floor(F.log2("sets"))).alias("typicality"),
        )
        clusters = store(
            anchors.select(
                "node", "size", "typicality", _cluster_key("anchor.shingle")
            ),
            "clusters",
        )
        points = attach(
            shingle_sets.select("node", "copies", "locator", "counts"),
            clusters,
            "node",
            "left_semi",
        )

        pivot_links = (
            None
            if count_links
            else self._links_in_crowds(clusters, points, fetch_texts, store)
        )
        if pivot_links is None:
            clusters = clusters.withColumn("component", F.lit(None).cast("long"))
        else:
            clusters = self._with_settled_clusters(
                clusters, connected_components(pivot_links, store), store
            )
        assignments = store(
            _assign_cluster_pairs(attach(postings, clusters.drop("size"), "node")),
            "seats",
        )
        links = self._compare(assignments, points, fetch_texts, store)
        return links if pivot_links is None else links.unionByName(pivot_links)

    def _shared_postings(self, shingle_sets: DataFrame) -> DataFrame:
        """Return a posting per set and rare ``shingle``, for shingles that are among the rarest of several sets.

        If this is the first shingle shared with another set, the rarer ones cannot contribute to the overlap.
        ``reach`` is the resulting upper bound on the size of a matching set.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        max_match_size = F.floor(
            (F.col("size") - F.col("place")) * (numerator + denominator) / numerator
        ) - F.col("size")
        postings = shingle_sets.select(
            "node", "size", F.posexplode("rarest").alias("place", "shingle")
        )
        is_hot = detect_hot_keys(postings, ["shingle"])
        if is_hot is None:
            set_count = F.count("*").over(Window.partitionBy("shingle"))
        else:
            # Hot shingles are known to be widely shared, so avoid shuffling them to one partition to count them.
            salted_count = F.count("*").over(
                Window.partitionBy("shingle", F.when(is_hot, F.col("node")))
            )
            set_count = F.when(is_hot, sys.maxsize).otherwise(salted_count)
        return (
            postings.withColumn("sets", set_count)
            .filter("sets > 1")
            .withColumn("reach", max_match_size)
            .drop("place")
        )

    def _links_in_crowds(
        self, clusters: DataFrame, points: DataFrame, fetch_texts: _Fetch, store: Store
    ) -> DataFrame | None:
        """Return the links between each hot cluster and its pivots, or None if there are no hot clusters.

        The pivots are one chunk of the cluster plus its most typical set, which is likely the original.
        Near-duplicates that are too dissimilar to match each other often still connect through that set.
        """
        cluster_stats = clusters.groupBy("cluster").agg(
            F.ceil(F.sum(_slot_count()) / self.tile_texts).alias("pieces"),
            F.max_by("node", "typicality").alias("centre"),
        )
        hot_clusters = store(
            cluster_stats.filter(F.col("pieces") > _HOT_GROUP_CHUNKS), "crowds"
        )
        if hot_clusters.isEmpty():
            return None
        is_pivot = (F.pmod(F.xxhash64("cluster", "node"), F.col("pieces")) == 0) | (
            F.col("node") == F.col("centre")
        )
        assignments = attach(clusters, hot_clusters, "cluster").select(
            "node",
            "size",
            F.bitwise_not("cluster").alias("left_cluster"),
            F.col("cluster").alias("right_cluster"),
            _explode_join_sides(left=is_pivot, right=F.lit(True)),
        )
        return self._compare(assignments, points, fetch_texts, store)

    def _with_settled_clusters(
        self, clusters: DataFrame, components: DataFrame, store: Store
    ) -> DataFrame:
        """Reassign the sets of each large known ``component`` to dedicated clusters."""
        large_components = (
            components.groupBy("component")
            .count()
            .filter(F.col("count") >= self.tile_texts // 2)
        )
        members = store(
            attach(
                components, store(large_components, "large"), "component", "left_semi"
            ),
            "settled",
        )
        cluster = F.when(F.col("component").isNull(), F.col("cluster")).otherwise(
            _cluster_key("component")
        )
        return store(
            attach(clusters, members, "node", "left").withColumn("cluster", cluster),
            "clusters",
        )

    def _compare(
        self, seats: DataFrame, points: DataFrame, fetch_texts: _Fetch, store: Store
    ) -> DataFrame:
        """Find candidates in each cluster pair using R-trees, then verify them against the full texts."""
        width, ratio = self.width, self._ratio
        is_self_join = F.col("left_cluster") == F.col("right_cluster")
        tiles = (
            tiled(
                seats, _CLUSTER_PAIR_KEYS, "node", _slot_count(), self.tile_texts, store
            )
            .filter(~is_self_join | (F.col("left_piece") <= F.col("right_piece")))
            .withColumn(
                "is_mirrored",
                is_self_join & (F.col("left_piece") == F.col("right_piece")),
            )
            .join(points, "node")
            .select(
                *_CLUSTER_PAIR_KEYS,
                *TILE_CHUNK_COLUMNS,
                "is_mirrored",
                "is_left",
                "node",
                "copies",
                "locator",
                "counts",
            )
        )
        filtered = tiles.groupBy(*_CLUSTER_PAIR_KEYS, *TILE_CHUNK_COLUMNS).applyInArrow(
            lambda tile: _filter_candidates(tile, ratio), tiles.drop("counts").schema
        )
        candidates = store(filtered, "survivors")
        candidate_locators = store(candidates.select("locator").distinct(), "wanted")
        candidate_texts = fetch_texts(candidate_locators).dropDuplicates(["locator"])
        verified = (
            candidates.join(candidate_texts, "locator")
            .groupBy(*_CLUSTER_PAIR_KEYS, *TILE_CHUNK_COLUMNS)
            .applyInArrow(
                lambda tile: _verify_candidates(tile, width, ratio),
                "node long, other long, partners long",
            )
        )
        return store(verified, "links")


def _slot_count() -> Column:
    return F.ceil(F.col("size") / _SHINGLES_PER_SLOT)


def _cluster_key(group_column: str) -> Column:
    """Build a cluster key from ``group_column`` and the log2 bucket of the set size."""
    return F.xxhash64(F.lit(group_column), group_column, F.floor(F.log2("size"))).alias(
        "cluster"
    )


def _explode_join_sides(left: Column, right: Column) -> Column:
    """Emit one row for each join side that a set belongs to, flagged by ``is_left``."""
    return F.explode(
        F.array_compact(F.array(F.when(left, True), F.when(right, False)))
    ).alias("is_left")


def _assign_cluster_pairs(postings: DataFrame) -> DataFrame:
    """Assign each set to the pairs formed by its own cluster and any cluster that may contain a match.

    Sets are joined to whole clusters, since even the most common shingle appears in only a few of them.
    """
    clusters = postings.groupBy("shingle", "cluster", "component").agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.count("*").alias("sets"),
    )
    cluster = F.col("cluster")
    other_cluster = F.col("other.cluster")
    has_other_sets = (cluster != other_cluster) | (F.col("other.sets") > 1)
    sizes_compatible = (F.col("size") <= F.col("other.reach")) & (
        F.col("other.size") <= F.col("reach")
    )
    is_connected = F.coalesce(
        F.col("component") == F.col("other.component"), F.lit(False)
    )
    assignments = (
        lookup_join(
            postings,
            clusters.select("shingle", F.struct("*").alias("other")),
            "shingle",
        )
        .filter(has_other_sets & sizes_compatible & ~is_connected)
        .select(
            "node",
            "size",
            cluster,
            F.least(cluster, other_cluster),
            F.greatest(cluster, other_cluster),
        )
        .toDF("node", "size", "cluster", *_CLUSTER_PAIR_KEYS)
        .distinct()
    )
    sides = _explode_join_sides(
        left=cluster == F.col("left_cluster"), right=cluster == F.col("right_cluster")
    )
    return assignments.select("node", "size", *_CLUSTER_PAIR_KEYS, sides)


def _with_representatives(rows: DataFrame, store: Store) -> DataFrame:
    min_locator = F.min(F.struct(F.col("locator.id").isNull(), "locator"))["locator"]
    representatives = rows.groupBy("component").agg(
        min_locator.alias("leader"), F.count("*").alias("component_size")
    )
    representatives = store(
        representatives.filter(F.col("component_size") > 1), "leaders"
    )
    return attach(rows, representatives, "component", "left").withColumns(
        {
            "leader": F.coalesce("leader", "locator"),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )


def _tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices, and a mask of the pairs to compare.

    A mirrored tile contains every pair twice, so the mask keeps only one ordering.
    """
    is_left = column_to_numpy(tile, "is_left")
    nodes = column_to_numpy(tile, "node")
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    pair_predicate = np.less if tile["is_mirrored"][0].as_py() else np.not_equal
    return left, right, pair_predicate.outer(nodes[left], nodes[right])


def _filter_candidates(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the tile rows that belong to at least one pair passing the count-vector filter."""
    left, right, pair_mask = _tile_pairs(tile)
    if pair_mask.any():
        points = to_count_matrix(column_to_numpy(tile, "counts"))
        pair_mask &= CountTree(points[right]).candidates(points[left], threshold)
    return tile.drop_columns("counts").take(
        np.concatenate([left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)]])
    )


def _verify_candidates(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return each matched row's smallest reachable node in the tile and its number of matching documents."""
    left, right, pair_mask = _tile_pairs(tile)
    shingle_sets = [
        distinct(hashes)
        for hashes in shingle_hashes(tile["text"].combine_chunks(), width)
    ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    pair_mask &= meets_jaccard_threshold(
        _intersection_sizes(shingle_sets, left, right),
        sizes[left, None],
        sizes[right],
        threshold,
    )

    nodes = column_to_numpy(tile, "node")
    copies = column_to_numpy(tile, "copies")
    match_counts = np.zeros(len(shingle_sets), np.int64)
    match_counts[left], match_counts[right] = (
        pair_mask @ copies[right],
        copies[left] @ pair_mask,
    )
    left_matches, right_matches = np.nonzero(pair_mask)
    component_ids = local_connected_components(
        nodes, left[left_matches], right[right_matches]
    )
    return pa.table(
        {"node": nodes, "other": component_ids, "partners": match_counts}
    ).filter(match_counts > 0)


def _intersection_sizes(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying membership matrices of the shared shingles."""
    set_ids = np.repeat(
        np.arange(len(shingle_sets), dtype=np.int32),
        [len(shingle_set) for shingle_set in shingle_sets],
    )
    shingles = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    is_shared = np.bincount(shingles) > 1
    set_ids = set_ids[is_shared[shingles]]
    shingles = shingles[is_shared[shingles]]
    chunk_ids, columns = np.divmod(
        np.cumsum(is_shared, dtype=np.int32)[shingles] - 1, _MATRIX_COLUMNS
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        membership = np.zeros(
            (len(shingle_sets), columns[in_chunk].max() + 1), np.float32
        )
        membership[set_ids[in_chunk], columns[in_chunk]] = 1
        overlaps += (membership[left] @ membership[right].T).astype(np.int64)
    return overlaps
