"""Cluster near-duplicate documents using Order MinHash and banded alignment.

1. Exact duplicates are collapsed, and texts that share a signature go into the same LSH bucket.
2. Each text is compared with the leaders of its buckets. This resolves a near-duplicate cluster of
   any size with a few comparisons per member.
3. If a bucket still contains several clusters, the texts outside its largest cluster are compared
   with all other texts in the bucket, so no match within a bucket is missed.
4. A common passage can create a hot bucket of dissimilar texts. Most of these are pruned first,
   using shingle counts to prove that they overlap too little with any other cluster.

Comparisons run in tiles of bounded size, so a large bucket is spread over many tasks. A tile emits
only edges that merge two clusters, never all pairs. Clusters are the connected components.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelake import storage
from framelake.llm import columns, order_minhash
from framelake.llm.alignment import edit_distance_within
from framelake.llm.words import Sequences, Words
from framelake.operators import bloom
from framelake.operators.components import connected_components
from framelake.operators.joins import join_skewed_groups, materialize_join_side

# Fixed overhead added to each text's byte size, to limit the number of short texts per tile.
_TEXT_OVERHEAD_BYTES = 2000

_SKETCH = "struct<size long, buckets array<long>>"


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity thresholds and candidate search settings for near-duplicate detection.

    Texts are compared as lowercase words. Two texts match if the Jaccard index of their labelled
    shingles is at least ``min_overlap`` and their edit similarity is at least ``min_similarity``.
    Edit similarity is ``1 - edit_distance / max_length``, measured in words.

    Texts with the same shingle order and a Jaccard index of J share a signature with probability
    ``1 - (1 - J ** signature_shingles) ** signatures``: by default 0.99997 at 0.8. Use more or
    shorter signatures with a lower ``min_overlap``. A tile holds two blocks of ``block_bytes``,
    and ``crowded_texts`` is the hot bucket threshold. These two settings do not affect the result.
    """

    shingle_words: int = 5
    min_overlap: float = 0.8
    min_similarity: float = 0.8
    signatures: int = 20
    signature_shingles: int = 4
    block_bytes: int = 2**19
    crowded_texts: int = 512


def duplicate_classes(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``kept`` for each row.

    ``class_id`` is the smallest id in the cluster, and ``kept`` marks that document. Null ids sort
    last. Null and empty texts form one cluster, and a text shorter than a shingle only matches the
    same words. Rows with the same id and text get the same result. Other columns are not read.
    """
    return _assign_duplicate_classes(docs, settings).select(
        "row_key.doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        (F.col("row_key") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row per cluster from ``duplicate_classes``, with all its columns.

    If the canonical document has several rows, a hash of their other columns breaks the tie.
    """
    canonical_keys = (
        _assign_duplicate_classes(docs, settings)
        .select(F.col("keeper").alias("row_key"))
        .distinct()
    )
    rows = columns.packed(docs, columns.row_key())
    by_row_key = Window.partitionBy("row_key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = rows.withColumn("repeat", F.row_number().over(by_row_key)).filter(
        F.col("repeat") == 1
    )
    return columns.unpack_rows(deduplicated.join(canonical_keys, "row_key", "semi"))


def _assign_duplicate_classes(docs: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Return each row's ``row_key`` and the key of its cluster's canonical row (``keeper``)."""
    sketch = columns.map_texts(
        docs.sparkSession, partial(_compute_sketches, settings), _SKETCH
    )
    digest = F.unhex(F.md5(columns.sanitize_text())).alias("digest")
    weight = F.octet_length(columns.sanitize_text()).cast("long") + _TEXT_OVERHEAD_BYTES
    sketches = storage.materialize(
        docs.select(
            columns.row_key(), digest, weight.alias("weight"), F.inline(F.array(sketch))
        )
    )
    first_row = F.min(F.struct(_keep_priority(), "weight", "size", "buckets")).alias(
        "first"
    )
    texts = (
        sketches.groupBy("digest")
        .agg(_member_count(), first_row)
        .select("digest", "members", "first.*")
    )
    texts = storage.materialize(
        texts.withColumn("node", F.monotonically_increasing_id())
    )

    components = _find_components(docs, texts, settings)
    clustered = texts.select("node", "seniority").join(components, "node")
    representatives = clustered.groupBy("component").agg(
        _member_count(), F.min("seniority").alias("eldest")
    )
    clustered = join_skewed_groups(
        clustered, representatives, ["component"], "node"
    ).select("node", "eldest")
    canonical_keys = texts.join(clustered, "node", "left").select(
        "digest",
        "members",
        F.coalesce("eldest", "seniority")["row_key"].alias("keeper"),
    )
    return join_skewed_groups(sketches, canonical_keys, ["digest"], "row_key").select(
        "row_key", "keeper"
    )


def _find_components(
    docs: DataFrame, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near duplicate."""
    entries = _find_candidate_buckets(texts)
    contents = _fetch_texts(docs, texts.join(entries, "node", "semi"))

    # The text with the largest total bucket size is most likely the original of the others.
    leader = F.max(F.struct("popularity", "node"))["node"]
    leaders = entries.groupBy("bucket").agg(_member_count(), leader.alias("leader"))
    entries_with_leader = join_skewed_groups(entries, leaders, ["bucket"], "node")
    leader_groups = entries_with_leader.selectExpr(
        "leader AS bucket",
        "node",
        "weight",
        "size",
        "node AS component",
        "node = leader AS side",
    ).distinct()
    leader_edges = _links(leader_groups, contents, settings)
    components = storage.materialize(connected_components(leader_edges))

    component = F.coalesce("component", "node")
    clustered_entries = entries.join(components, "node", "left").select(
        "bucket",
        "node",
        "weight",
        "size",
        component.alias("component"),
        component.alias("side"),
    )
    remaining_edges = _links(
        _prune_hot_buckets(clustered_entries, contents, settings), contents, settings
    )
    return connected_components(
        remaining_edges.union(components.select("node", "component"))
    )


def _find_candidate_buckets(texts: DataFrame) -> DataFrame:
    """Return one row per text and non-singleton ``bucket``, with the text's ``popularity``."""
    entries = texts.select(
        "node", "weight", "size", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket").agg(_member_count()).filter(F.col("members") > 1)
    )
    total_bucket_size = F.sum("members").over(Window.partitionBy("node"))
    entries = join_skewed_groups(entries, shared_buckets, ["bucket"], "node")
    return storage.materialize(
        entries.withColumn("popularity", total_bucket_size).drop("members")
    )


def _fetch_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each node's ``text``, using a Bloom filter to avoid shuffling most other documents."""
    node_keys, metrics = storage.materialize_with_metrics(
        texts.select("node", "seniority.row_key")
    )
    rows = docs.select(columns.row_key(), columns.sanitize_text().alias("text"))
    candidates = bloom.prefilter_by_ids(
        rows, node_keys, metrics["rows"], "row_key"
    ).dropDuplicates(["row_key"])
    return storage.materialize(
        candidates.join(node_keys, "row_key").select("node", "text")
    )


def _prune_hot_buckets(
    entries: DataFrame, contents: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Remove texts from hot buckets if they cannot match another component in the bucket.

    Only shingles that also occur in another component can be shared. To reach ``min_overlap``, they
    must make up a minimum fraction of the combined size of the text and the bucket's shortest text.
    """
    hot_buckets = _compute_bucket_stats(entries, settings).filter(
        F.col("probes") > settings.crowded_texts
    )
    if hot_buckets.isEmpty():
        return entries
    hot_buckets = hot_buckets.select("bucket", "members", "shortest")
    entries_with_stats = storage.materialize(
        join_skewed_groups(entries, hot_buckets, ["bucket"], "node", "left")
    )
    is_hot = F.col("members").isNotNull()
    nodes, _ = materialize_join_side(
        entries_with_stats.filter(is_hot).select("node", "component").distinct()
    )
    exclusive_counts = _count_exclusive_shingles(contents.join(nodes, "node"), settings)

    min_match_size = F.greatest("shortest", settings.min_overlap * F.col("size"))
    min_shared = (
        (F.col("size") + min_match_size)
        * settings.min_overlap
        / (1 + settings.min_overlap)
    )
    is_prunable = is_hot & (F.col("size") - F.col("private") < min_shared - 1e-6)
    candidates = entries_with_stats.join(exclusive_counts, "node", "left").filter(
        ~is_prunable.eqNullSafe(True)
    )
    return candidates.select(entries.columns)


def _count_exclusive_shingles(texts: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Return a lower bound (``private``) on each node's count of component-exclusive shingles.

    A shingle exclusive to one component is counted only for the minimum and maximum node containing
    it. This allows map-side partial aggregation, so common passages do not cause skew.
    """
    shingles = columns.map_texts(
        texts.sparkSession, partial(_compute_shingles, settings), "array<long>"
    )
    occurrences = texts.select(
        "node", "component", F.explode(shingles).alias("shingle")
    )
    nodes = F.array_distinct(F.array(F.min("node"), F.max("node")))
    exclusive_shingles = occurrences.groupBy("shingle").agg(
        F.when(F.min("component") == F.max("component"), nodes).alias("holders")
    )
    nodes = exclusive_shingles.select(F.explode("holders").alias("node"))
    return storage.materialize(nodes.groupBy("node").agg(F.count("*").alias("private")))


def _compute_bucket_stats(entries: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Compute per-bucket statistics. ``probes`` counts the texts outside the ``heaviest`` side."""
    side_stats = entries.groupBy("bucket", "side").agg(
        _member_count(),
        F.sum("weight").alias("weight"),
        F.min("size").alias("shortest"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
    )
    largest_side = F.max(F.struct("weight", "side", "members"))
    return side_stats.groupBy("bucket").agg(
        (F.sum("members") - largest_side["members"]).alias("probes"),
        largest_side["side"].alias("heaviest"),
        F.ceil((F.sum("weight") - F.max("weight")) / settings.block_bytes).alias(
            "probe_blocks"
        ),
        F.ceil(F.max("weight") / settings.block_bytes).alias("other_blocks"),
        F.sum("members").alias("members"),
        F.min("shortest").alias("shortest"),
        F.bit_xor("membership").alias("membership"),
    )


def _links(
    entries: DataFrame, contents: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Return near-duplicate edges per ``bucket``, skipping pairs within its largest ``side``.

    Probes and other texts are hash-partitioned into separate blocks, and each probe block is paired
    with every other block to form a tile. Buckets with identical members are deduplicated.
    """
    buckets = (
        _compute_bucket_stats(entries, settings)
        .filter("probes > 0")
        .dropDuplicates(["membership"])
    )
    is_probe = F.col("side") != F.col("heaviest")
    probe_blocks = F.col("probe_blocks")
    partition_hash = F.xxhash64("node", "bucket")
    block = F.when(is_probe, F.pmod(partition_hash, probe_blocks))
    block = block.otherwise(
        probe_blocks + F.pmod(partition_hash, F.col("other_blocks"))
    )
    num_paired_blocks = probe_blocks + F.when(
        is_probe, F.col("other_blocks")
    ).otherwise(0)
    tile = F.struct(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    tile_assignments = (
        join_skewed_groups(entries, buckets, ["bucket"], "node")
        .withColumns({"is_probe": is_probe, "block": block})
        .withColumn(
            "partner",
            F.explode(
                F.when(
                    num_paired_blocks > 0, F.sequence(F.lit(0), num_paired_blocks - 1)
                )
            ),
        )
        .filter(F.col("partner") != F.col("block"))
        .select(tile.alias("tile"), "node", "component", "is_probe")
    )

    def find_tile_edges(texts: pa.Table) -> pa.Table:
        return _link_tile(settings, texts)

    tiles = tile_assignments.join(contents.drop("weight"), "node").groupBy("tile")
    return storage.materialize(
        tiles.applyInArrow(find_tile_edges, "src long, dst long")
    )


def _member_count() -> Column:
    return F.count("*").alias("members")


def _keep_priority() -> Column:
    is_null_id = F.col("row_key.doc_id").isNull().alias("lacks_id")
    return F.struct(is_null_id, "row_key").alias("seniority")


def _hash_words(texts: pa.Array) -> Sequences:
    return Words(pc.utf8_lower(texts)).hashes()


def _compute_shingles(settings: NearDedupConfig, texts: pa.Array) -> pa.Array:
    return order_minhash.labelled_shingles(
        _hash_words(texts), settings.shingle_words
    ).to_arrow()


def _compute_sketches(settings: NearDedupConfig, texts: pa.Array) -> pa.Array:
    shingles = order_minhash.labelled_shingles(
        _hash_words(texts), settings.shingle_words
    )
    signature_matrix = order_minhash.signatures(
        shingles, settings.signatures, settings.signature_shingles
    )
    buckets = Sequences(
        signature_matrix.ravel(), np.arange(len(texts) + 1) * settings.signatures
    )
    return pa.StructArray.from_arrays(
        [shingles.lengths, buckets.to_arrow()], ["size", "buckets"]
    )


def _link_tile(settings: NearDedupConfig, tile: pa.Table) -> pa.Table:
    """Return edges from each probe to similar texts that are not yet in its component."""
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    words = _hash_words(tile["text"].combine_chunks())
    shingles = order_minhash.labelled_shingles(words, settings.shingle_words)
    shingles, sizes = (
        shingles.holding(pd.factorize(shingles.values)[0]),
        shingles.lengths,
    )

    edges = []
    is_unprocessed = np.ones(len(nodes), bool)
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_unprocessed[probe] = False
        is_candidate = is_unprocessed & (components != components[probe])
        if not is_candidate.any():
            continue
        in_probe = np.zeros(len(shingles.values), bool)
        in_probe[shingles[probe]] = True
        shared_counts = np.add.reduceat(
            in_probe[shingles.values], shingles.starts, dtype=np.int32
        )
        jaccard = shared_counts / (sizes + sizes[probe] - shared_counts)
        for candidate in np.flatnonzero(
            is_candidate & (jaccard >= settings.min_overlap)
        ):
            if components[candidate] != components[probe] and _meets_edit_similarity(
                words[probe], words[candidate], settings.min_similarity
            ):
                edges.append((nodes[probe], nodes[candidate]))
                components[components == components[candidate]] = components[probe]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"src": src, "dst": dst})


def _meets_edit_similarity(a: np.ndarray, b: np.ndarray, min_similarity: float) -> bool:
    max_edits = int((1 - min_similarity) * max(len(a), len(b)) + 1e-9)
    return edit_distance_within(a, b, max_edits) is not None
