"""Size-balanced sharding using fixed virtual slots.

Each record is hashed by its text to one of a few thousand virtual slots, and that assignment is stable. A small,
versioned map assigns slots to shards. Rebalancing after corpus growth or a change in shard count updates only
that map, so only records in reassigned slots move.

Identical texts share a slot and therefore a shard. The exception is a duplicate group larger than a whole shard:
the map lists it in ``spread_texts``, and its hash is salted with the record id to avoid skew.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.running import distributed_running_totals
from holdfast.sources.files import Folder
from holdfast.sources.literals import literal
from holdfast.sources.scratch import materialize

RECORD_OVERHEAD = 8


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, with the hashes of skewed texts that need salting."""

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_texts: list[int]

    def virtual_slot(self, record_id: Column, text_hash: Column) -> Column:
        key = F.when(
            text_hash.isin(self.spread_texts), F.xxhash64(text_hash, record_id)
        ).otherwise(text_hash)
        return F.pmod(key, F.lit(len(self.shard_of_slot))).cast("int")

    def shard(self, virtual_slot: Column) -> Column:
        return literal(self.shard_of_slot, "array<int>")[virtual_slot]

    def moves_since(self, previous: SlotMap) -> dict[int, tuple[int, int]]:
        """Return ``{slot: (old_shard, new_shard)}`` for the slots reassigned since ``previous``."""
        pairs = enumerate(zip(previous.shard_of_slot, self.shard_of_slot))
        return {slot: (old, new) for slot, (old, new) in pairs if old != new}


@dataclass(frozen=True)
class Sharder:
    """Manages the slot maps of one corpus in ``map_folder``. Concurrent writers are not supported.

    A record's size is the UTF-8 byte length of its text plus 8. Null text is treated as an empty string.
    Texts are never split, so a long one can skew its shard, as can duplicate rows with the same id.
    Null ids are allowed, other columns are ignored, and empty input produces an evenly distributed map.

    ``virtual_slots`` is fixed by the first map. Rebalancing does not move slots off a shard that is at most
    ``tolerance`` above the mean.
    """

    map_folder: str
    virtual_slots: int = 4096
    tolerance: float = 0.002
    id_column: str = "doc_id"
    text_column: str = "text"

    def slot_map(
        self, spark: SparkSession, version: int | None = None
    ) -> SlotMap | None:
        """Load the given map version (the latest by default), or return None if no map has been stored."""
        folder = Folder(spark, self.map_folder)
        version_files = [
            name for name in folder.names_in("versions") if name.endswith(".json")
        ]
        if not version_files:
            return None
        name = version_files[-1] if version is None else f"{version:08d}.json"
        return SlotMap(**json.loads(folder.read_text(f"versions/{name}")))

    def assign(self, docs: DataFrame, num_shards: int) -> DataFrame:
        """Rebalance the slot map, persist it if it changed, and assign each record to a shard.

        Returns the id, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``map_version`` and
        ``position``, a contiguous zero-based index within the shard, ordered by slot and id.
        """
        text_bytes = self._text.cast("binary")
        record_stats = docs.select(
            F.col(self.id_column).alias("id"),
            (F.length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.xxhash64(self._text).alias("text_hash"),
        )
        records = materialize(record_stats, "records")
        slot_map = self._rebalanced(records, num_shards)
        slotted = records.withColumn(
            "virtual_slot", slot_map.virtual_slot(F.col("id"), F.col("text_hash"))
        )
        sharded = slotted.withColumn("shard", slot_map.shard(F.col("virtual_slot")))
        numbered = distributed_running_totals(
            sharded, ["shard"], ["virtual_slot", "id", "text_hash"], {"n": F.lit(1)}
        )
        return numbered.select(
            F.col("id").alias(self.id_column),
            "size",
            "text_crc32",
            "virtual_slot",
            "shard",
            F.lit(slot_map.version).alias("map_version"),
            (F.col("n") - 1).alias("position"),
        )

    def write(self, docs: DataFrame, path: str) -> None:
        """Write new ``shard=<n>`` Parquet partitions using the latest map, replacing any ``shard`` column."""
        slot_map = self.slot_map(docs.sparkSession)
        if slot_map is None:
            raise FileNotFoundError(f"No slot map has been stored in {self.map_folder}")
        slot = slot_map.virtual_slot(F.col(self.id_column), F.xxhash64(self._text))
        sharded = docs.withColumn("shard", slot_map.shard(slot))
        sharded.repartitionByRange("shard", slot, self.id_column).write.partitionBy(
            "shard"
        ).parquet(path)

    @property
    def _text(self) -> Column:
        return F.coalesce(self.text_column, F.lit(""))

    def _rebalanced(self, records: DataFrame, num_shards: int) -> SlotMap:
        spark = records.sparkSession
        latest = self.slot_map(spark) or SlotMap(0, 0, [-1] * self.virtual_slots, [])
        if not 1 <= num_shards <= len(latest.shard_of_slot):
            raise ValueError(
                f"The number of shards must be from 1 to {len(latest.shard_of_slot)}."
            )
        updated, loads = replace(latest, shards=num_shards), _bytes_per_slot(
            records, latest
        )
        if max(loads) * num_shards > sum(loads):
            # Safe to collect: fewer than ``num_shards`` groups can exceed the mean shard size.
            groups = records.groupBy("text_hash").agg(F.sum("size").alias("size"))
            skewed = [
                text_hash
                for text_hash, _ in groups.filter(
                    F.col("size") * num_shards > sum(loads)
                ).collect()
            ]
            updated = replace(
                updated, spread_texts=sorted({*latest.spread_texts, *skewed})
            )
            loads = _bytes_per_slot(records, updated)
        updated = replace(
            updated,
            shard_of_slot=rebalance_slots(
                loads, latest.shard_of_slot, num_shards, self.tolerance
            ),
        )
        if updated == latest:
            return latest
        updated = replace(updated, version=latest.version + 1)
        Folder(spark, self.map_folder).create_text(
            f"versions/{updated.version:08d}.json", json.dumps(asdict(updated))
        )
        return updated


def rebalance_slots(
    loads: Sequence[int],
    shard_of_slot: Sequence[int],
    num_shards: int,
    tolerance: float,
) -> list[int]:
    """Reassign slots to roughly equalize shard loads while limiting data movement.

    An overloaded shard keeps its largest slots up to the mean load. Its remaining slots, and any without a valid
    shard, go to the least-loaded shard, largest first. Empty ones are assigned round-robin for future records.
    """
    mean = sum(loads) / num_shards
    old_loads = [0] * num_shards
    new_loads = [0] * num_shards
    assignment = list(shard_of_slot)
    unassigned = []
    for load, shard in zip(loads, shard_of_slot):
        if 0 <= shard < num_shards:
            old_loads[shard] += load
    for slot in sorted(range(len(loads)), key=lambda slot: -loads[slot]):
        load, shard = loads[slot], shard_of_slot[slot]
        if not 0 <= shard < num_shards:
            unassigned.append(slot)
        elif (
            load
            and new_loads[shard]
            and new_loads[shard] + load > mean
            and old_loads[shard] > mean * (1 + tolerance)
        ):
            unassigned.append(slot)
        else:
            new_loads[shard] += load

    load_heap = sorted(zip(new_loads, range(num_shards)))
    for slot in unassigned:
        load, shard = load_heap[0]
        assignment[slot] = shard if loads[slot] else slot % num_shards
        heapq.heapreplace(load_heap, (load + loads[slot], shard))
    was_fully_assigned = all(0 <= shard < num_shards for shard in shard_of_slot)
    no_improvement = sum(load**2 for load, _ in load_heap) >= sum(
        load**2 for load in old_loads
    )
    return list(shard_of_slot) if was_fully_assigned and no_improvement else assignment


def _bytes_per_slot(records: DataFrame, slot_map: SlotMap) -> list[int]:
    slot = slot_map.virtual_slot(F.col("id"), F.col("text_hash"))
    loads = dict(records.groupBy(slot).agg(F.sum("size")).collect())
    return [loads.get(slot_id, 0) for slot_id in range(len(slot_map.shard_of_slot))]
