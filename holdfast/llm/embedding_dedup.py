"""Near-duplicate detection for embeddings using random-projection LSH and sorted-neighbourhood search.

Each pass hashes every vector to the sign bits of 64 random projections and sorts by that hash within each
label, which places similar vectors close together. Each vector is compared with a window of the following
vectors by exact cosine similarity. Verified pairs from all passes are merged into connected components.

In a large cluster, a window cannot cover all of a vector's neighbours, so the edges within each component are
then counted exactly. Core vectors, those within half the threshold angle of the component's first vector (the
pivot), all match each other and need no pairwise comparison. Only pairs involving a non-core vector are
compared, in tiles. No step emits the full list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.llm.arrays import column_to_numpy
from holdfast.llm.components import (
    connected_components,
    local_connected_components,
    with_copies,
)
from holdfast.llm.frames import attach
from holdfast.llm.tiles import TILE_CHUNK_COLUMNS, tiled
from holdfast.llm.vectors import is_valid_vector, sign_codes, normalize_vectors
from holdfast.operators.joins import lookup_join
from holdfast.operators.running import distributed_running_totals
from holdfast.sources.scratch import Store, materialize, workspace

_WINDOWS_PER_BLOCK = 4


@dataclass(frozen=True)
class EmbeddingDedup:
    """Match vectors with the same label whose double-precision cosine similarity is at least ``threshold``.

    There are no false positives. Passes are added until, among vectors that have a near-duplicate, the estimated
    fraction with at least one match reaches ``recall``. More similar pairs are more likely to be found.

    Rows never match if the label is null, or if the vector is null, empty, zero or has a null or non-finite
    element. Shorter vectors are zero-padded. Each row counts as a separate vector, so duplicate rows match each
    other, and ids may be duplicated or null. Other columns are ignored, and empty input produces empty output.
    """

    threshold: float = 0.93
    window: int = 128
    recall: float = 0.999
    seed: int = 0
    id_column: str = "vec_id"
    vector_column: str = "embedding"
    label_column: str = "label"

    def groups(self, embeddings_df: DataFrame) -> DataFrame:
        """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``."""
        vector = F.col(self.vector_column)
        label = F.col(self.label_column)
        fingerprint = F.struct(
            *[F.xxhash64(F.lit(salt), label, vector).alias(salt) for salt in ("a", "b")]
        )
        fingerprinted_df = embeddings_df.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(self.id_column).alias("id"),
            label.alias("label"),
            vector.alias("vector"),
            F.when(label.isNotNull() & is_valid_vector(vector), fingerprint).alias(
                "fingerprint"
            ),
        )
        with workspace() as store:
            df = with_copies(store(fingerprinted_df, "vectors"), store)
            nodes_df = df.filter(
                F.col("fingerprint").isNotNull() & (F.col("row") == F.col("node"))
            )
            label_stats_df = nodes_df.groupBy("label").agg(
                F.count("*").alias("n"), F.max(F.size("vector")).alias("width")
            )
            max_label_size, dim = (
                value or 1
                for value in label_stats_df.agg(F.max("n"), F.max("width")).first()
            )

            edges_df = self._links(
                nodes_df, range(self.passes(max_label_size)), dim, store
            )
            df = attach(df, connected_components(edges_df, store), "node", "left")
            df = df.withColumn("component", F.coalesce("component", "node"))
            component_stats_df = df.groupBy("component").agg(
                F.min("id").alias("component_id"),
                F.count("*").alias("n"),
                F.max("node").alias("last_node"),
            )
            df = attach(
                df,
                store(component_stats_df.filter(F.col("n") > 1), "components"),
                "component",
                "left",
            )
            members_df = df.filter(
                (F.col("row") == F.col("node"))
                & (F.col("last_node") > F.col("component"))
            )
            neighbour_counts_df = store(
                self._partners(members_df, dim, store), "partners"
            )

            component_id = F.coalesce("component_id", "id")
            result_df = attach(df, neighbour_counts_df, "node", "left").select(
                F.col("id").alias(self.id_column),
                (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                F.col("id").eqNullSafe(component_id).alias("kept"),
            )
            return materialize(result_df, "vector-groups")

    def passes(self, num_vectors: int) -> int:
        """Estimate the number of passes needed for a label with ``num_vectors`` uniformly distributed vectors.

        A pass finds a pair when their common hash prefix is long enough that only one window of vectors shares it.
        """
        prefix_bits = max(1.0, math.log2(num_vectors / self.window))
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** prefix_bits
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-min(collision_prob, self.recall))
        )

    def _links(
        self, nodes_df: DataFrame, passes: range, dim: int, store: Store
    ) -> DataFrame:
        """Find edges using the given passes, adding more passes when dense clusters overflow the window.

        Uses the Chao estimator: if many vectors matched in only one pass, others were likely missed by every pass.
        """
        edges_df = store(self._window_links(nodes_df, passes, dim), "links")
        while True:
            pass_counts_df = edges_df.groupBy("node").agg(
                F.count_distinct("pass").alias("n")
            )
            observed, singletons, doubletons = pass_counts_df.selectExpr(
                "count(*)", "count_if(n = 1)", "count_if(n = 2)"
            ).first()
            if (
                singletons * (singletons - 1) / (2 * (doubletons + 1))
                <= (1 - self.recall) * observed + 1
            ):
                return edges_df
            passes = range(passes.stop, 2 * passes.stop)
            edges_df = edges_df.union(
                store(self._window_links(nodes_df, passes, dim), "links")
            )

    def _window_links(self, nodes_df: DataFrame, passes: range, dim: int) -> DataFrame:
        """For each ``pass``, link every ``node`` with a verified match to its local component root, ``other``."""
        seed = self.seed
        threshold = self.threshold
        window = self.window

        def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                unit_vectors = normalize_vectors(batch["vector"], dim)
                keys = batch.select(["label", "id", "node"])
                for pass_id in passes:
                    hyperplanes = np.random.default_rng(
                        [seed, pass_id]
                    ).standard_normal((dim, 64))
                    pass_keys = keys.append_column(
                        "pass", pa.array(np.full(len(unit_vectors), pass_id))
                    )
                    yield pass_keys.append_column(
                        "bits", pa.array(sign_codes(unit_vectors @ hyperplanes))
                    )

        def find_block_edges(block: pa.Table) -> pa.Table:
            block = block.sort_by("place")
            unit_vectors = normalize_vectors(block["vector"], dim)
            node_ids = column_to_numpy(block, "node")
            is_match = np.triu(
                np.tril(unit_vectors @ unit_vectors.T >= threshold, window), 1
            )
            roots = local_connected_components(node_ids, *np.nonzero(is_match))
            has_match = is_match.any(axis=0) | is_match.any(axis=1)
            return pa.table(
                {"pass": block["pass"], "node": node_ids, "other": roots}
            ).filter(has_match)

        schema = StructType(
            [
                *nodes_df.select("label", "id", "node").schema,
                *StructType.fromDDL("pass long, bits long"),
            ]
        )
        hashed_df = nodes_df.select("label", "id", "node", "vector").mapInArrow(
            hash_vectors, schema
        )
        ranked_df = distributed_running_totals(
            hashed_df, ["pass", "label"], ["bits", "id"], {"place": F.lit(1)}
        )
        # Each block overlaps the next by one window so that pairs spanning the boundary are compared.
        position = F.col("place") - 1
        block_size = window * _WINDOWS_PER_BLOCK
        block_ids = F.sequence(
            F.floor(F.greatest(position - window, F.lit(0)) / block_size),
            F.floor(position / block_size),
        )
        return (
            ranked_df.join(nodes_df.select("node", "vector"), "node")
            .select(
                "pass",
                "label",
                F.explode(block_ids).alias("block"),
                "place",
                "node",
                "vector",
            )
            .groupBy("pass", "label", "block")
            .applyInArrow(find_block_edges, "pass long, node long, other long")
        )

    def _partners(self, members_df: DataFrame, dim: int, store: Store) -> DataFrame:
        """Count the rows that each ``node`` matches within its component, excluding its own exact duplicates."""
        threshold = self.threshold
        core_threshold = math.cos(math.acos(threshold) / 2) + 1e-9

        def flag_core_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                similarities = (
                    normalize_vectors(batch["vector"], dim)
                    * normalize_vectors(batch["pivot"], dim)
                ).sum(axis=1)
                yield batch.drop_columns("pivot").append_column(
                    "is_core", pa.array(similarities >= core_threshold)
                )

        def count_neighbours(tile: pa.Table) -> pa.Table:
            is_left = column_to_numpy(tile, "is_left")
            left = tile.filter(is_left)
            right = tile.filter(~is_left)
            is_match = (
                normalize_vectors(left["vector"], dim)
                @ normalize_vectors(right["vector"], dim).T
                >= threshold
            )
            is_match &= column_to_numpy(left, "node")[:, None] != column_to_numpy(
                right, "node"
            )
            counts = np.zeros(len(tile), np.int64)
            counts[is_left] = is_match @ column_to_numpy(right, "copies")
            counts[~is_left] = (
                column_to_numpy(left, "copies") @ is_match
            ) * column_to_numpy(right, "is_core")
            return pa.table({"node": tile["node"], "partners": counts}).filter(
                counts > 0
            )

        members_df = members_df.select("component", "node", "copies", "vector")
        pivots_df = members_df.filter(F.col("node") == F.col("component")).select(
            "component", "vector"
        )
        with_pivot_df = lookup_join(
            members_df,
            store(pivots_df.toDF("component", "pivot"), "pivots"),
            "component",
        )
        flagged_df = store(
            with_pivot_df.mapInArrow(
                flag_core_vectors, members_df.withColumn("is_core", F.lit(True)).schema
            ),
            "cores",
        )

        core_df = flagged_df.filter("is_core")
        core_sizes_df = store(
            core_df.groupBy("component").agg(F.sum("copies").alias("core_rows")),
            "core-sizes",
        )
        core_counts_df = attach(core_df, core_sizes_df, "component").select(
            "node", F.col("core_rows") - F.col("copies")
        )
        sides = F.when(F.col("is_core"), F.lit([False])).otherwise(F.lit([False, True]))
        exploded_df = flagged_df.withColumn("is_left", F.explode(sides))
        tiles_df = tiled(
            exploded_df,
            ["component"],
            "node",
            F.lit(1),
            self.window * _WINDOWS_PER_BLOCK,
            store,
        )
        tile_counts_df = tiles_df.groupBy(
            "component", *TILE_CHUNK_COLUMNS
        ).applyInArrow(count_neighbours, "node long, partners long")
        return (
            tile_counts_df.union(core_counts_df)
            .groupBy("node")
            .agg(F.sum("partners").alias("partners"))
        )
