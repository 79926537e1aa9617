"""Approximate nearest neighbour search using multi-index hashing.

Each vector is encoded as a 64-bit code: the signs of its principal components after a rotation learned by
iterative quantization (ITQ). The code is split into four separately indexed substrings. By the pigeonhole
principle, two codes within a Hamming radius differ by at most about a quarter of it in some substring, so
probing that smaller radius in each index retrieves every match. Candidates are reranked by exact cosine similarity.

Each index is partitioned into cells by the leading bits of its substring, and a query is replicated only to
the cells within its probe radius. Cells with too many indexed rows or queries are split into tiles to handle skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import column_to_numpy, concat_ranges
from holdfast.llm.frames import bounded_sample
from holdfast.llm.tiles import TILE_CHUNK_COLUMNS, tiled
from holdfast.llm.vectors import is_valid_vector, sign_codes, normalize_vectors
from holdfast.session import get_shuffle_partitions
from holdfast.sources.literals import literal
from holdfast.sources.scratch import materialize, workspace

CODE_BITS = 64
_SUBSTRINGS = 4
_SUBSTRING_BITS = CODE_BITS // _SUBSTRINGS
_ROTATION_STEPS = 30
_SAMPLE_QUERIES = 256
_MATCH_SCHEMA = "query_id long, vec_id long, score double, distance long"


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes unit vectors as binary codes."""

    centre: np.ndarray
    projection: np.ndarray

    def units(self, vectors: pa.Array) -> np.ndarray:
        return normalize_vectors(vectors, len(self.centre))

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        return sign_codes((unit_vectors - self.centre) @ self.projection)

    def coded(self, rows: DataFrame) -> DataFrame:
        """Add a ``code`` column with the binary code of each ``vector``."""

        def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "code", pa.array(self.encode(self.units(batch["vector"])))
                )

        return rows.mapInArrow(
            add_codes, rows.withColumn("code", F.lit(0).cast("long")).schema
        )


def fit_quantizer(unit_vectors: np.ndarray, seed: int) -> BinaryQuantizer:
    """Fit a quantizer with ITQ, alternately optimizing the binary codes and the rotation."""
    centre = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
    centred = unit_vectors - centre
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
    components = centred @ axes

    def orthogonalize(matrix: np.ndarray) -> np.ndarray:
        u, _, vh = np.linalg.svd(matrix, full_matrices=False)
        return u @ vh

    rotation = orthogonalize(
        np.random.default_rng(seed).standard_normal((axes.shape[1], CODE_BITS))
    )
    for _ in range(_ROTATION_STEPS):
        rotation = orthogonalize(components.T @ np.sign(components @ rotation))
    return BinaryQuantizer(centre, axes @ rotation)


@dataclass(frozen=True)
class NeighbourIndex:
    """A materialized index of ``size`` rows, each with an ``id``, ``vector`` and ``code``.

    Ids are integers. Rows with a null id, or whose vector is null, empty, zero or has a null or non-finite
    component, are dropped from both the index and the queries. Shorter vectors are zero-padded; a query with more
    dimensions than every indexed vector has no matches. Duplicate ids keep their best score. Other columns are
    ignored, and an empty index returns no matches. ``cell_rows`` bounds task memory without affecting results.
    """

    rows: DataFrame
    size: int
    coder: BinaryQuantizer
    id_column: str
    vector_column: str
    cell_rows: int = 8192

    def search(self, queries: DataFrame, k: int, recall: float = 0.99) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

        Self-matches are excluded, and ties go to the smaller id. The Hamming radius is calibrated to reach
        ``recall`` on sample queries. It is widened for queries with fewer than ``k`` matches, up to a full scan.
        """
        radius = self.radius_for(k, recall)
        pending = self._coded(queries)
        results = []
        while True:
            matches = self._probe(pending, radius, k)
            completed_ids = matches.filter(F.col("rank") == k).select("query_id")
            pending = materialize(
                pending.join(completed_ids.toDF("id"), "id", "left_anti"),
                "open-queries",
            )
            if radius >= CODE_BITS or pending.isEmpty():
                return reduce(DataFrame.union, [*results, matches]).select(
                    "query_id", "rank", "vec_id", "score"
                )
            results.append(matches.join(completed_ids, "query_id", "left_semi"))
            radius = min(2 * radius + _SUBSTRINGS, CODE_BITS)

    def within(self, queries: DataFrame, radius: int, k: int) -> DataFrame:
        """Like ``search``, but consider exactly the codes within ``radius`` and include the Hamming ``distance``."""
        return self._probe(self._coded(queries), radius, k)

    def radius_for(self, k: int, recall: float) -> int:
        """Estimate the Hamming radius needed for ``recall`` at ``k`` by brute-force search for 256 sampled rows."""
        if self.size <= k + 1:
            return CODE_BITS
        quantizer = self.coder
        sample = bounded_sample(
            self.rows, F.struct("code", "id"), _SAMPLE_QUERIES, self.size
        )
        sample_queries = _VectorBatch(sample.toArrow(), quantizer)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _VectorBatch(batch, quantizer)
                top_n = min(k + 1, batch.num_rows)
                nearest = np.argpartition(
                    sample_queries.units @ rows.units.T, -top_n, axis=1
                )[:, -top_n:]
                yield from _rerank(sample_queries, rows, nearest, k).to_batches()

        distances = [
            row.distance
            for row in _merge_top_k(
                self.rows.mapInArrow(scan, _MATCH_SCHEMA), k
            ).collect()
        ]
        return (
            int(np.quantile(distances, recall, method="higher"))
            if distances
            else CODE_BITS
        )

    def _coded(self, queries: DataFrame) -> DataFrame:
        valid_df = _select_valid_vectors(queries, self.id_column, self.vector_column)
        return materialize(
            self.coder.coded(
                valid_df.filter(F.size("vector") <= len(self.coder.centre))
            ),
            "queries",
        )

    def _probe(self, queries: DataFrame, radius: int, k: int) -> DataFrame:
        cell_bits = min((self.size // self.cell_rows).bit_length(), _SUBSTRING_BITS)
        # If every substring exceeded its own radius, the total Hamming distance would exceed the search radius.
        sub_radii = [(radius - i) // _SUBSTRINGS for i in range(_SUBSTRINGS)]
        masks = [
            [mask for mask in range(1 << cell_bits) if mask.bit_count() <= sub_radius]
            for sub_radius in sub_radii
        ]
        mask = F.explode(literal(masks, "array<array<long>>")[F.col("substring")])
        probes = _assign_cells(queries, cell_bits).withColumn("flip", mask)
        probes = probes.withColumns(
            {"cell": F.col("cell").bitwiseXOR(F.col("flip")), "is_left": F.lit(True)}
        )
        combined = probes.drop("flip").unionByName(
            _assign_cells(self.rows, cell_bits).withColumn("is_left", F.lit(False))
        )
        quantizer = self.coder
        tile_key = ["substring", "cell", *TILE_CHUNK_COLUMNS]

        def probe_tile(tile: pa.Table) -> pa.Table:
            is_left = column_to_numpy(tile, "is_left")
            substring = tile["substring"][0].as_py()
            query_batch = _VectorBatch(tile.filter(is_left), quantizer)
            rows = _VectorBatch(tile.filter(~is_left), quantizer)
            hits = _retrieve(
                query_batch.codes,
                rows.codes,
                substring,
                cell_bits,
                sub_radii[substring],
                radius,
            )
            return _rerank(query_batch, rows, hits, k)

        with workspace() as store:
            tiles = tiled(
                combined,
                ["substring", "cell"],
                "id",
                F.lit(1),
                2 * self.cell_rows,
                store,
            )
            # Probing a tile costs far more than reading it, so Spark must not coalesce these partitions by size.
            repartitioned = tiles.repartition(
                get_shuffle_partitions(queries.sparkSession), *tile_key
            )
            return materialize(
                _merge_top_k(
                    repartitioned.groupBy(*tile_key).applyInArrow(
                        probe_tile, _MATCH_SCHEMA
                    ),
                    k,
                ),
                "neighbours",
            )


def build_index(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_vectors: int = 8192,
    seed: int = 0,
) -> NeighbourIndex:
    """Fit the quantizer on a deterministic sample of ``sample_vectors`` rows, then encode every valid row."""
    rows = _select_valid_vectors(embeddings, id_column, vector_column)
    row_count, max_dim = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = bounded_sample(rows, F.col("id"), sample_vectors, row_count).toArrow()
    quantizer = fit_quantizer(normalize_vectors(sample["vector"], max_dim or 1), seed)
    return NeighbourIndex(
        materialize(quantizer.coded(rows), "codes"),
        row_count,
        quantizer,
        id_column,
        vector_column,
    )


class _VectorBatch:
    """NumPy arrays of the ids, codes and unit vectors of one task's queries or indexed rows."""

    def __init__(
        self, rows: pa.Table | pa.RecordBatch, quantizer: BinaryQuantizer
    ) -> None:
        self.ids = column_to_numpy(rows, "id")
        self.codes = column_to_numpy(rows, "code").view(np.uint64)
        self.units = quantizer.units(rows["vector"])


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    return vectors.filter(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))


def _assign_cells(rows: DataFrame, cell_bits: int) -> DataFrame:
    """Explode to one row per ``substring``, using the substring's leading bits as its ``cell``."""

    def extract_cell(substring: int) -> Column:
        shift = (substring + 1) * _SUBSTRING_BITS - cell_bits
        return F.shiftrightunsigned("code", shift).bitwiseAND((1 << cell_bits) - 1)

    return rows.select(
        "*",
        F.posexplode(F.array(*map(extract_cell, range(_SUBSTRINGS)))).alias(
            "substring", "cell"
        ),
    )


def _retrieve(
    query_codes: np.ndarray,
    codes: np.ndarray,
    substring: int,
    cell_bits: int,
    sub_radius: int,
    radius: int,
) -> Iterator[np.ndarray]:
    """Yield, per query, the indices of a cell's codes within ``sub_radius`` on the substring and ``radius`` overall."""

    def extract_substrings(full_codes: np.ndarray) -> np.ndarray:
        return (
            (full_codes >> substring * _SUBSTRING_BITS)
            .astype(np.uint16)
            .astype(np.int64)
        )

    num_buckets = 1 << (_SUBSTRING_BITS - cell_bits)
    cells, bucket_ids = np.divmod(extract_substrings(codes), num_buckets)
    bucket_order = np.argsort(bucket_ids)
    sizes = np.bincount(bucket_ids, minlength=num_buckets)
    starts = np.cumsum(sizes) - sizes
    masks = [
        np.flatnonzero(np.bitwise_count(np.arange(num_buckets)) <= max_bits)
        for max_bits in range(sub_radius + 1)
    ]
    for query_code, cell, bucket in zip(
        query_codes, *np.divmod(extract_substrings(query_codes), num_buckets)
    ):
        probe_buckets = bucket ^ masks[sub_radius - int(cell ^ cells[0]).bit_count()]
        hits = bucket_order[concat_ranges(starts[probe_buckets], sizes[probe_buckets])]
        yield hits[np.bitwise_count(codes[hits] ^ query_code) <= radius]


def _rerank(
    queries: _VectorBatch,
    rows: _VectorBatch,
    hits_per_query: Iterator[np.ndarray],
    k: int,
) -> pa.Table:
    """Return the top ``k`` distinct ids among each query's hits, by exact cosine similarity."""
    query_indices = [np.empty(0, np.int64)]
    row_indices = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    num_duplicates = len(rows.ids) - len(np.unique(rows.ids))
    for query_index, hits in enumerate(hits_per_query):
        hits = hits[rows.ids[hits] != queries.ids[query_index]]
        # Unlike a matrix product, rounding here does not depend on row position, so equal vectors tie exactly.
        cosines = (rows.units[hits] * queries.units[query_index]).sum(axis=1)
        if len(hits) > k + num_duplicates:
            meets_cutoff = (
                cosines
                >= np.partition(cosines, -k - num_duplicates)[-k - num_duplicates]
            )
            hits = hits[meets_cutoff]
            cosines = cosines[meets_cutoff]
        order = np.lexsort((rows.ids[hits], -cosines))
        if num_duplicates:
            order = order[
                np.sort(np.unique(rows.ids[hits[order]], return_index=True)[1])
            ]
        order = order[:k]
        query_indices.append(np.full(len(order), query_index))
        row_indices.append(hits[order])
        scores.append(cosines[order])
    query_indices, row_indices, scores = map(
        np.concatenate, (query_indices, row_indices, scores)
    )
    distances = np.bitwise_count(
        queries.codes[query_indices] ^ rows.codes[row_indices]
    ).astype(np.int64)
    return pa.table(
        {
            "query_id": queries.ids[query_indices],
            "vec_id": rows.ids[row_indices],
            "score": scores,
            "distance": distances,
        }
    )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches across tasks and keep the top ``k`` for each query."""
    deduped = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"), F.min("distance").alias("distance")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduped.withColumn("rank", rank).filter(F.col("rank") <= k)
