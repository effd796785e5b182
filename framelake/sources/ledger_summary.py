"""A compact, persisted summary of the ledger that identifies ids that are definitely new.

The summary is a scalable Bloom filter (Almeida et al., 2007): when a layer is full, a new one is
added with capacity for at least a quarter of all ids so far. This bounds its size at 4 bytes per
id. Each layer has a false positive rate of about 1 in 8,000, and ten trillion ids need fewer than
a hundred layers.
"""

import json
import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import storage
from framelake.operators import bloom

IDS_PER_BLOCK = 22
MIN_BLOCKS = 256
GROWTH_RATIO = 0.25

_BLOCKS_PER_FILE = 2**21


@dataclass(frozen=True)
class LedgerSummary:
    """An immutable Bloom filter of at most ``ids`` ids. ``layers`` lists each layer's block count."""

    spark: SparkSession
    location: str
    layers: list[int]
    ids: int

    @classmethod
    def build(cls, ids: DataFrame, location: str) -> "LedgerSummary":
        """Build a summary of the ``detection_id`` column and write it to a new folder."""
        return cls(ids.sparkSession, location, [], 0).extend(ids, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "LedgerSummary":
        """Open a stored summary, or return an empty one if the location does not exist."""
        if not storage.exists(spark, location):
            return cls(spark, location, [], 0)
        return cls(
            spark,
            location,
            **json.loads(storage.read_bytes(spark, _size_file_path(location))),
        )

    def extend(self, ids: DataFrame, location: str) -> "LedgerSummary":
        """Write a summary of the existing ids plus ``ids``, without reading the ledger."""
        added_count = ids.count()
        free_capacity = sum(self.layers) * IDS_PER_BLOCK - self.ids
        layers = list(self.layers)
        if added_count > free_capacity or not layers:
            layer_capacity = max(
                added_count - free_capacity, GROWTH_RATIO * (self.ids + added_count)
            )
            layers.append(max(MIN_BLOCKS, math.ceil(layer_capacity / IDS_PER_BLOCK)))
        extended = LedgerSummary(self.spark, location, layers, self.ids + added_count)

        *previous_blocks, target_block = extended._blocks()
        if 0 < free_capacity < added_count:
            use_previous_layer = (
                F.pmod(F.xxhash64(F.lit("layer"), "detection_id"), F.lit(added_count))
                < free_capacity
            )
            target_block = F.when(use_previous_layer, previous_blocks[-1]).otherwise(
                target_block
            )
        return extended._save(
            self._read().unionByName(bloom.build_entries(ids, target_block))
        )

    def screen(self, ids: DataFrame) -> DataFrame:
        """Return the distinct rows with a ``maybe_processed`` flag, which has no false negatives."""
        if not self.layers:
            return ids.distinct().withColumn("maybe_processed", F.lit(False))
        # Use a sort-merge join: a broadcast would keep the whole summary on the driver for the
        # lifetime of the result.
        blocks = self._read().hint("merge")
        probes = ids.distinct().withColumn(
            "probed", F.explode(F.array(*self._blocks()))
        )
        probe_results = bloom.probe(probes, blocks, F.col("probed"), "found")
        return probe_results.groupBy(ids.columns).agg(
            F.bool_or("found").alias("maybe_processed")
        )

    def _blocks(self) -> list[Column]:
        """Return an id's block index in each layer. Indexes are global across layers."""
        offsets = accumulate(self.layers, initial=0)
        return [
            offset + bloom.block_index(size)
            for offset, size in zip(offsets, self.layers)
        ]

    def _read(self) -> DataFrame:
        return storage.read_parquet_or_empty(self.spark, self.location, bloom.SCHEMA)

    def _save(self, entries: DataFrame) -> "LedgerSummary":
        file_count = math.ceil(sum(self.layers) / _BLOCKS_PER_FILE)
        combined = (
            bloom.combine(entries)
            .repartition(file_count, "block")
            .sortWithinPartitions("block")
        )
        combined.write.parquet(self.location, compression="zstd")
        size_json = json.dumps({"layers": self.layers, "ids": self.ids})
        storage.write_bytes(
            self.spark, _size_file_path(self.location), size_json.encode()
        )
        return self


def _size_file_path(location: str) -> str:
    return f"{location}/_size.json"
