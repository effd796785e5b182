"""Detect documents that contain benchmark items, including partial or reordered matches.

1. A *seed* is an n-gram of ``min_match`` words. A Bloom filter of the items' seeds is broadcast,
   and each document is reduced to an *excerpt*: the words covered by seeds that pass the filter.
   Tiles (matching word spans) can only occur there, so no match is lost and the full texts are
   never shuffled.
2. Excerpts and items are joined on their seeds.
3. Pairs with enough shared seeds are tiled, and reported if the tiles cover enough of the item.

Words are lowercased runs of letters and digits, so matching ignores case and punctuation.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelake import storage
from framelake.llm import columns, tiling
from framelake.llm.words import Sequences, Words, window_hashes
from framelake.operators import joins

MIN_MATCH, MIN_COVERAGE = 4, 0.5

# One 64-bit cell per seed, capped at 32 MB. Extra seeds only raise the false positive rate.
_MAX_FILTER_CELLS = 2**22
_BIT_SHIFTS = (34, 40, 46, 52)

_TILES_SCHEMA = "array<struct<item_start int, text_start int, length int>>"
_TILE_ARROW_TYPE = pa.struct({name: pa.int32() for name in tiling.Tile._fields})


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each leaked item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Coverage is the fraction of an item's words
    covered by tiles, whose start positions are zero-based word offsets. Null texts and texts with
    fewer than ``min_match`` words never match. Both inputs are deduplicated, and ids may be null.
    """
    leaks = _match_benchmark_items(docs, benchmark, min_match, min_coverage)
    return leaks.select("row_key.doc_id", "item_id", "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``contaminated``, and the ``item_id`` and ``coverage`` of the highest-coverage match.

    Ties go to the smallest item id. Clean documents, including null and empty texts, get a null
    ``item_id`` and a coverage of 0. All rows and their other columns are preserved.
    """
    best_item_id = F.min(F.struct(-F.col("coverage"), "item_id"))["item_id"]
    leaks = _match_benchmark_items(docs, benchmark, min_match, min_coverage).groupBy(
        "row_key"
    )
    best_matches, _ = joins.materialize_join_side(
        leaks.agg(best_item_id.alias("item_id"), F.max("coverage").alias("coverage"))
    )
    return columns.unpack_rows(
        columns.packed(docs, columns.row_key()).join(best_matches, "row_key", "left"),
        contaminated=F.col("coverage").isNotNull(),
        item_id=F.col("item_id"),
        coverage=F.coalesce("coverage", F.lit(0.0)),
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    spark = docs.sparkSession
    item_features = columns.map_texts(
        spark,
        partial(_extract_item_seeds, min_match),
        "struct<item_words array<long>, seeds array<long>>",
    )
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    items = (
        benchmark.select(item_key, "text")
        .distinct()
        .select("item", F.inline(F.array(item_features)))
    )
    items, metrics = storage.materialize_with_metrics(
        items, seeds=F.sum(F.size("seeds"))
    )

    excerpt = columns.map_texts(
        spark,
        partial(
            _extract_excerpts, _build_seed_filter(items, metrics["seeds"]), min_match
        ),
        "struct<words array<long>, places array<long>, seeds array<long>>",
    )
    excerpts = docs.select(columns.row_key(), F.inline(F.array(excerpt)))
    excerpts = storage.materialize(excerpts.filter(F.size("seeds") > 0).distinct())

    pairs = storage.materialize(
        _find_candidate_pairs(excerpts, items, min_match, min_coverage)
    )
    pair_counts = pairs.groupBy("item").agg(F.count("*").alias("members"))
    pairs = joins.join_skewed_groups(
        pairs, pair_counts.join(items.drop("seeds"), "item"), ["item"], "row_key"
    )
    pairs = pairs.join(excerpts.drop("seeds"), "row_key")

    tiles_udf = columns.make_arrow_udf(spark, _compute_tiles, _TILES_SCHEMA)
    tiled = pairs.select(
        "row_key",
        "item.item_id",
        F.size("item_words").alias("item_size"),
        F.explode(
            F.array(tiles_udf("item_words", "words", "places", F.lit(min_match)))
        ).alias("tiles"),
    )
    covered_words = F.aggregate(
        "tiles.length", F.lit(0), lambda total, length: total + length
    )
    tiled = tiled.withColumn("coverage", covered_words / F.col("item_size"))
    return tiled.filter(F.col("coverage") >= min_coverage)


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the (``row_key``, ``item``) pairs that share enough seeds to reach ``min_coverage``.

    A phrase common to many items would pair each of them with every document containing it. Prefix
    filtering avoids this: each item's most frequent seeds are excluded from the join, as long as
    the excluded seeds could not reach the coverage threshold on their own.
    """
    min_shared_seeds = F.ceil(F.size("item_words") * min_coverage / min_match - 1e-9)
    seeds = items.select(
        "item", min_shared_seeds.alias("needed"), F.explode("seeds").alias("seed")
    )
    seed_counts = seeds.groupBy("seed").agg(F.count("*").alias("members"))
    by_item = Window.partitionBy("item")
    rank = F.row_number().over(by_item.orderBy(F.desc("members"), "seed"))
    selective_seeds = (
        joins.join_skewed_groups(seeds, seed_counts, ["seed"], "item")
        .withColumn("left_out", (F.col("members") > 1) & (rank < F.col("needed")))
        .withColumn("needed", F.col("needed") - F.count_if("left_out").over(by_item))
        .filter(~F.col("left_out"))
    )
    selective_seeds, _ = joins.materialize_join_side(
        selective_seeds.select("seed", "item", "needed")
    )
    doc_seeds = excerpts.select(
        "row_key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    shared_counts = (
        doc_seeds.join(selective_seeds, "seed")
        .groupBy("row_key", "item", "needed")
        .count()
    )
    return shared_counts.filter(F.col("count") >= F.col("needed")).select(
        "row_key", "item"
    )


def _build_seed_filter(items: DataFrame, seed_count: int) -> Broadcast:
    num_cells = min(2 ** seed_count.bit_length(), _MAX_FILTER_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    seeds = items.select(F.explode("seeds").alias("seed"))
    seeds_by_cell = seeds.groupBy(F.pmod("seed", F.lit(num_cells)).alias("cell"))
    cell_masks = seeds_by_cell.agg(
        F.bit_or(F.expr(bitmask_sql)).alias("bits")
    ).toArrow()
    seed_filter = np.zeros(num_cells, np.int64)
    seed_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(seed_filter.view(np.uint64))


def _extract_item_seeds(min_match: int, texts: pa.Array) -> pa.Array:
    words = Words.plain(texts).hashes()
    seeds, is_full_window = window_hashes(words, min_match)
    fields = [words.to_arrow(), seeds.where(is_full_window).to_arrow()]
    return pa.StructArray.from_arrays(fields, ["item_words", "seeds"])


def _extract_excerpts(
    seed_filter: Broadcast, min_match: int, texts: pa.Array
) -> pa.Array:
    words = Words.plain(texts).hashes()
    seeds, is_full_window = window_hashes(words, min_match)
    cells = seed_filter.value[
        (seeds.values & (len(seed_filter.value) - 1)).view(np.int64)
    ]
    is_candidate = is_full_window
    for shift in _BIT_SHIFTS:
        is_candidate &= ((cells >> ((seeds.values >> shift) & 63)) & 1).astype(bool)

    # Keep the word after each run as a 0 sentinel so that a tile cannot span the gap.
    is_covered = np.zeros(len(is_candidate), bool)
    is_covered[np.flatnonzero(is_candidate)[:, None] + np.arange(min_match)] = True
    keep_mask = is_covered | np.roll(is_covered, 1)
    fields = [
        words.holding(words.values * is_covered).where(keep_mask),
        Sequences.counting(words.lengths).where(keep_mask),
        seeds.where(is_candidate),
    ]
    return pa.StructArray.from_arrays(
        [field.to_arrow() for field in fields], ["words", "places", "seeds"]
    )


def _compute_tiles(
    items: pa.Array, excerpts: pa.Array, places: pa.Array, min_match: pa.Array
) -> pa.Array:
    items, excerpts, places = map(Sequences.from_arrow, (items, excerpts, places))
    tiles = []
    for row, min_length in enumerate(min_match.to_pylist()):
        matches = tiling.tile(
            items[row].view(np.uint64), excerpts[row].view(np.uint64), min_length
        )
        tiles.append(
            [
                (start, places[row][offset], length)
                for start, offset, length in sorted(matches)
            ]
        )
    return pa.array(tiles, pa.list_(_TILE_ARROW_TYPE))
