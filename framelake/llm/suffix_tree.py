"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A text is tokenized into words, with A-Z lowercased, followed by an end token that also serves as
the context of the first word. Each token is predicted from the longest preceding context that is a
state of the tree. A context becomes a state only if its predictions differ from its own suffix's.

Every level of the tree grows with the corpus and is a distributed table. Counting and scoring each
shuffle one packed window per token to the bucket that holds its n-grams, so disk usage is linear
in the input size. Words and longer n-grams are identified by 64-bit hashes.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake import storage
from framelake.llm import columns
from framelake.llm.ngram_buckets import (
    WINDOWS_SCHEMA,
    BucketLayout,
    BloomFilter,
    iter_suffix_keys,
    pieces,
    max_suffix_lengths,
    tokenize,
    windows_at,
)
from framelake.llm.words import Sequences
from framelake.operators.joins import join_skewed_groups
from framelake.session import ship_package

# Smoothing: the absolute discount per count, and the pseudo-count weight of the suffix prior.
DISCOUNT, PRIOR_DRAWS = 0.75, 32

# Broadcast size limits. They affect shuffle volume but never change a score.
BROADCAST_ROWS, SCREEN_CELLS = 2**19, 2**22

_TOKENS_PER_BUCKET, _MIN_BUCKETS = 2**20, 256

# An n-gram is a hot key if its count exceeds the average bucket size divided by this value.
_NGRAMS_PER_BUCKET = 8
_ROWS_PER_PROBE, _TOKENS_PER_PROBE = 32, 256

# Terms are quantized to this many fractional bits so that sums are independent of order.
_TERM_BITS = 40

_COUNTS = "key long, context long, suffix long, length long, bucket long, count long"

# Each request or response links one block of texts to one bucket. ``owners`` holds the
# delta-encoded text index of each token. One request per block also carries its per-text records.
_TEXT = "doc_id {}, n_tokens long, n_known long, log_counts double"
_REQUESTS = f"{WINDOWS_SCHEMA}, copy long, block long, owners binary, texts array<struct<{_TEXT}>>"
_REPLIES = f"""
    block long, tokens long, owners binary, gains array<double>, word_owners binary,
    word_counts binary, texts array<struct<{_TEXT}>>"""


@dataclass
class SuffixTree:
    """A fitted model with n-grams of at most ``order`` tokens.

    ``ngrams`` has the ``key``, ``count``, ``is_word`` and ``gain`` of every word, and of every
    longer n-gram that is or continues a state. Each occurrence adds its gain to the root's score.
    ``bucket`` is the bucket assigned by ``layout``, or null for a hot key.
    """

    ngrams: DataFrame
    train_tokens: int
    distinct_tokens: int
    layout: BucketLayout

    @property
    def order(self) -> int:
        return self.layout.order


def fit(
    docs: DataFrame, max_depth: int = 3, min_count: int = 8, min_divergence: float = 2.0
) -> SuffixTree:
    """Fit the tree on all texts, with one counting pass for words and one for longer n-grams.

    An n-gram must occur at least ``min_count`` times, regardless of corpus size. Rarer
    continuations of a context are pooled and share their probability mass according to the
    suffix's distribution. A context is retained if its count times its Kullback-Leibler divergence
    from its suffix exceeds ``min_divergence`` nats per frequent continuation, or if it is a suffix
    of a retained context.

    Null texts are treated as empty, and rows are not deduplicated. Empty input produces a model
    with an empty vocabulary that scores every text 0.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(columns.sanitize_text().alias("text"))
    is_word = F.col("is_word")
    is_frequent = F.col("count") >= min_count
    counts, totals = storage.materialize_with_metrics(
        _count_words(texts, max_depth + 1),
        tokens=F.sum(F.when(is_word, F.col("count"))),
        words=F.count_if(is_word),
        frequent=F.count_if(is_word & is_frequent),
    )
    words, layout = _plan_layout(counts, totals, max_depth + 1, min_count)
    unigram_prob = (F.col("count") + 1) / (totals["tokens"] + totals["words"] + 1)
    level = words.filter(is_frequent).withColumns(
        {"predicted": unigram_prob, "suffix": F.lit(None).cast("long")}
    )

    levels, level_size = [], totals["frequent"]
    if max_depth and level_size:
        ngram_counts = _count_ngrams(texts, layout, min_count)
        _release_shuffles(docs.sparkSession)
        while len(levels) < max_depth and level_size:
            next_level = ngram_counts.filter(F.col("length") == len(levels) + 2).drop(
                "length"
            )
            level, metrics = storage.materialize_with_metrics(
                _with_smoothed_probabilities(next_level, level, level_size)
            )
            levels.append(level)
            level_size = metrics["rows"]

    ngrams = words.withColumn("gain", F.lit(0.0))
    if levels:
        gains = _compute_gains(levels, min_divergence).withColumn(
            "is_word", F.lit(False)
        )
        aggs = [F.max(name).alias(name) for name in ("count", "is_word", "bucket")]
        ngrams = (
            ngrams.unionByName(gains)
            .groupBy("key")
            .agg(*aggs, F.sum("gain").alias("gain"))
        )
        ngrams = storage.materialize(ngrams)
    return SuffixTree(ngrams, totals["tokens"], totals["words"], layout)


def score(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole text. ``base_score`` uses only the root, a
    unigram model with add-one smoothing and one extra symbol for out-of-vocabulary words. A null
    or empty text has only the end token. IDs may be null or duplicated. Other columns are not read.

    A retried task must receive its rows in the same order, as it does when reading from files.
    Otherwise the job may fail, but it will not return incorrect scores.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", columns.sanitize_text().alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    entries = tree.ngrams.select("bucket", "key", "count", "gain")
    layout = spark.sparkContext.broadcast(tree.layout)
    hot_entries = (
        entries.filter("bucket IS NULL").drop("bucket").toArrow().combine_chunks()
    )
    hot_entries_bc = spark.sparkContext.broadcast(hot_entries)

    # Salt the buckets, since the input may be larger than the training set or skewed differently.
    salt_factors = _estimate_salt_factors(texts, layout)
    max_salt = F.get(
        F.split(F.lit(" ".join(map(str, salt_factors - 1))), " "), F.expr("int(bucket)")
    )
    salt = F.explode(F.sequence(F.lit(0), max_salt.cast("long")))
    salted_entries = entries.filter("bucket IS NOT NULL").withColumn("copy", salt)
    requests = texts.mapInArrow(
        partial(_build_lookup_requests, layout, salt_factors), _REQUESTS.format(id_type)
    )
    _release_shuffles(spark)

    def process_bucket(bucket_requests: pa.Table, bucket_entries: pa.Table) -> pa.Table:
        lookup_tables = [
            bucket_entries.select(["key", "count", "gain"]),
            hot_entries_bc.value,
        ]
        return _process_lookup_requests(
            layout.value,
            bucket_requests,
            pa.concat_tables(lookup_tables, promote_options="default"),
        )

    by_bucket = requests.groupBy("bucket", "copy").cogroup(
        salted_entries.groupBy("bucket", "copy")
    )
    responses = by_bucket.applyInArrow(process_bucket, _REPLIES.format(id_type))
    sums = responses.groupBy("block").applyInArrow(
        _aggregate_responses, f"{_TEXT.format(id_type)}, gain double"
    )

    log_normalizer = math.log10(tree.train_tokens + tree.distinct_tokens + 1)
    base_score = F.col("log_counts") - F.col("n_tokens") * log_normalizer
    scores = base_score.alias("base_score"), (base_score + F.col("gain")).alias("score")
    return sums.select("doc_id", "n_tokens", "n_known", *scores)


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Sequences]]:
    """Yield the rows and tokens of each block of texts."""
    for batch in batches:
        start = 0
        for block in columns.blocks(batch["text"]):
            yield batch[start : start + len(block)], tokenize(block)
            start += len(block)


def _count_words(texts: DataFrame, order: int) -> DataFrame:
    """Count words exactly, and estimate longer n-gram counts from a sample to detect hot keys."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for _, tokens in _blocks(batches):
            words, counts = np.unique(tokens.values, return_counts=True)
            n_tokens = len(tokens.values)
            positions = rng.integers(n_tokens, size=n_tokens // _TOKENS_PER_PROBE)
            _, *samples = iter_suffix_keys(windows_at(tokens.values, positions, order))
            keys = np.concatenate([words, *(ngram_keys for ngram_keys, _ in samples)])
            counts = np.append(
                counts, np.full(len(keys) - len(words), _TOKENS_PER_PROBE)
            )
            is_word = np.arange(len(keys)) < len(words)
            yield pa.record_batch({"key": keys, "is_word": is_word, "count": counts})

    partial_counts = texts.mapInArrow(
        count_words, "key long, is_word boolean, count long"
    )
    return partial_counts.groupBy("key", "is_word").agg(F.sum("count").alias("count"))


def _plan_layout(
    counts: DataFrame, totals: dict[str, int], order: int, min_count: int
) -> tuple[DataFrame, BucketLayout]:
    """Choose a bucket layout and return ``(words, layout)``, with ``bucket`` added to the words."""
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(_MIN_BUCKETS, n_partitions, totals["tokens"] // _TOKENS_PER_BUCKET)
    max_hot_keys_per_length = min(
        _NGRAMS_PER_BUCKET * n_buckets, BROADCAST_ROWS / order
    )
    is_hot = F.col("count") > totals["tokens"] / max_hot_keys_per_length
    hot_keys = pd.Index(counts.filter(is_hot).toArrow()["key"].to_numpy()).unique()

    bucket = F.when(~is_hot, F.pmod("key", F.lit(n_buckets)))
    words = counts.filter("is_word").withColumn("bucket", bucket)
    bloom_filter = BloomFilter.of(
        words.filter(F.col("count") >= min_count), totals["frequent"], SCREEN_CELLS
    )
    return words, BucketLayout(
        order, n_buckets, hot_keys, _collect_top_words(words), bloom_filter
    )


def _count_ngrams(texts: DataFrame, layout: BucketLayout, min_count: int) -> DataFrame:
    """Materialize the ``_COUNTS`` rows for all frequent n-grams of two or more tokens."""
    layout_bc = texts.sparkSession.sparkContext.broadcast(layout)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _blocks(batches):
            yield pa.record_batch(layout_bc.value.deal(tokens.values)[0])

    def count_bucket(rows: pa.Table) -> pa.Table:
        return pa.concat_tables(_counts_in_bucket(layout_bc.value, rows, min_count))

    counts = (
        texts.mapInArrow(assign_buckets, WINDOWS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_bucket, _COUNTS)
    )
    sums = counts.groupBy(counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )
    return storage.materialize(sums.filter(F.col("count") >= min_count))


def _counts_in_bucket(
    layout: BucketLayout, rows: pa.Table, min_count: int
) -> Iterator[pa.Table]:
    """Yield a bucket's frequent n-gram counts and partial hot-key counts, one table per length."""
    windows = np.hstack([layout.unpack(chunk)[0] for chunk in pieces(rows)])
    lengths = max_suffix_lengths(windows)
    positions = np.arange(windows.shape[1])
    suffixes = windows[-1]
    for length, (ngrams, contexts) in islice(
        enumerate(iter_suffix_keys(windows), 1), 1, None
    ):
        positions = positions[lengths[positions] >= length]
        key_ids, keys = pd.factorize(ngrams[positions])
        key_positions = np.empty(len(keys), np.int64)
        key_positions[key_ids] = positions
        counts = np.bincount(key_ids)
        is_hot = layout.is_crowded(keys)
        is_retained = is_hot | (counts >= min_count)
        retained_ids = np.flatnonzero(is_retained)
        bucket = np.full(len(retained_ids), rows["bucket"][0].as_py())
        yield pa.table(
            {
                "key": keys[retained_ids],
                "context": contexts[key_positions[retained_ids]],
                "suffix": suffixes[key_positions[retained_ids]],
                "length": np.full(len(retained_ids), length),
                "bucket": pa.array(bucket, mask=is_hot[retained_ids]),
                "count": counts[retained_ids],
            }
        )
        # Prune rare suffixes: an n-gram cannot be more frequent than its suffix.
        positions = positions[is_retained[key_ids]]
        suffixes = ngrams


def _release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark deletes the files of finished shuffles."""
    spark._jvm.System.gc()


def _join_salted(
    rows: DataFrame, table: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Run a salted join of all rows with the table. Sampled key counts affect only the salting."""
    sampled_keys = rows.select(join_key).sample(1 / _ROWS_PER_PROBE, seed=0)
    key_counts = sampled_keys.groupBy(join_key).agg(
        (_ROWS_PER_PROBE * F.count("*")).alias("members")
    )
    groups = table.withColumn("is_known", F.lit(True)).join(
        key_counts, join_key, "full"
    )
    return (
        join_skewed_groups(rows, groups, [join_key], salt_col)
        .filter("is_known")
        .drop("members", "is_known")
    )


def _join_lookup(
    ngrams: DataFrame, table: DataFrame, size: int, join_key: str
) -> DataFrame:
    """Join a lookup table of ``size`` rows: broadcast if small, otherwise salt to handle skew."""
    if size <= BROADCAST_ROWS:
        return ngrams.join(F.broadcast(table), join_key)
    return _join_salted(ngrams, table, join_key, "key")


def _with_smoothed_probabilities(
    level: DataFrame, prev_level: DataFrame, size: int
) -> DataFrame:
    """Add each n-gram's smoothed (``predicted``) and lower-order (``inherited``) probabilities."""
    contexts = prev_level.selectExpr(
        "key AS context",
        "count AS seen",
        "suffix AS parent",
        "bucket AS context_bucket",
    )
    suffixes = prev_level.selectExpr("key AS suffix", "predicted AS inherited")
    level = _join_lookup(
        _join_lookup(level, contexts, size, "context"), suffixes, size, "suffix"
    )
    smoothed_count = F.col("count") - DISCOUNT + PRIOR_DRAWS * F.col("inherited")
    return level.withColumn("predicted", smoothed_count / (F.col("seen") + PRIOR_DRAWS))


def _compute_gains(levels: list[DataFrame], min_divergence: float) -> DataFrame:
    """Prune contexts by divergence and return log10 probability ratios against their suffixes.

    A state's gain is the backoff ratio shared by its rare continuations. A frequent continuation's
    gain is its own log ratio minus that backoff. The ratios along a token's path multiply to the
    ratio of its longest state to the root.
    """
    ngrams = reduce(DataFrame.unionByName, levels)
    count = F.col("count")
    context_count = F.col("seen")
    suffix_prob = F.col("inherited")
    rare_count = context_count - F.sum(count)
    rare_suffix_prob = 1 - F.sum(suffix_prob)
    divergence = F.sum(count * F.log(count / (context_count * suffix_prob)))
    divergence += rare_count * F.log(
        F.greatest(rare_count, F.lit(1)) / (context_count * rare_suffix_prob)
    )
    contexts = ngrams.groupBy("context", "seen", "parent", "context_bucket").agg(
        (divergence > min_divergence * F.count("*")).alias("diverges"),
        F.log10((1 - F.sum("predicted")) / rare_suffix_prob).alias("backoff"),
    )
    contexts = storage.materialize(contexts)

    # The suffix of a state is always a state.
    states = contexts.filter("diverges")
    for _ in levels[1:]:
        parents = states.selectExpr("parent AS context", "true AS is_parent").distinct()
        states = contexts.join(parents, "context", "left").filter(
            "diverges OR is_parent"
        )
    states = states.select("context", "seen", "context_bucket", "backoff")
    states, metrics = storage.materialize_with_metrics(states)

    continuations = _join_lookup(
        ngrams, states.select("context", "backoff"), metrics["rows"], "context"
    )
    gain = F.log10(F.col("predicted") / suffix_prob) - F.col("backoff")
    return continuations.select("key", "count", "bucket", gain.alias("gain")).union(
        states
    )


def _collect_top_words(words: DataFrame) -> pd.Series:
    """Collect the most frequent words that fit in a broadcast, taking whole log-count bins."""
    count_bin = F.floor(16 * F.log2("count"))
    remaining_rows, cutoff_bin = BROADCAST_ROWS, -1
    for bin_id, n_rows in sorted(
        words.groupBy(count_bin).count().collect(), reverse=True
    ):
        remaining_rows -= n_rows
        if remaining_rows < 0:
            cutoff_bin = bin_id
            break
    top_words = (
        words.filter(count_bin > cutoff_bin)
        .select("key", "count")
        .toArrow()
        .to_pandas()
    )
    return top_words.set_index("key")["count"].sort_values(ascending=False)


def _estimate_salt_factors(texts: DataFrame, layout: Broadcast) -> np.ndarray:
    """Estimate how many salt values each bucket needs from a sample of the texts."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _blocks(batches):
            buckets, sizes = np.unique(
                layout.value.homes(tokens.values), return_counts=True
            )
            yield pa.record_batch({"bucket": buckets.astype(np.int64), "tokens": sizes})

    sample = texts.select("text").sample(1 / _ROWS_PER_PROBE, seed=0)
    sizes = (
        sample.mapInArrow(count_tokens, "bucket long, tokens long")
        .groupBy("bucket")
        .sum("tokens")
    )
    buckets, token_counts = (column.to_numpy() for column in sizes.toArrow().columns)
    salt_factors = np.ones(layout.value.buckets, np.int64)
    salt_factors[buckets] += _ROWS_PER_PROBE * token_counts // (2 * _TOKENS_PER_BUCKET)
    return salt_factors


def _build_lookup_requests(
    layout: Broadcast, copies: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute unigram terms for the top words locally, and build bucket lookups for the rest."""
    for block_index, (rows, tokens) in enumerate(_blocks(batches)):
        id_prefix = f"{TaskContext.get().partitionId()} {block_index} ".encode()
        digest = hashlib.sha256(id_prefix + tokens.values.tobytes()).digest()
        block_id = int.from_bytes(digest[:8], signed=True)

        windows, positions, counts = layout.value.deal(tokens.values)
        fields = {
            "doc_id": rows.column(0),
            "n_tokens": tokens.lengths,
            "n_known": tokens.where(counts > 0).lengths,
            "log_counts": tokens.holding(np.log10(counts + 1)).reduce(np.add),
        }
        texts = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        text_offsets = len(texts) * (
            np.arange(len(positions) + 1) > block_id % len(positions)
        )
        text_ids = positions.holding(
            tokens.spread(np.arange(len(tokens)))[positions.values]
        )
        routing_fields = {
            "copy": block_id % copies[windows["bucket"].to_numpy()],
            "block": np.full(len(positions), block_id),
            "owners": _pack_owners(text_ids),
            "texts": pa.ListArray.from_arrays(text_offsets, texts),
        }
        yield pa.record_batch({**windows, **routing_fields})


def _process_lookup_requests(
    layout: BucketLayout, requests: pa.Table, entries: pa.Table
) -> pa.Table:
    """Sum the gains of each request by text, and look up the counts of its unranked words."""
    keys = pd.Index(entries["key"].to_numpy())
    # Missing keys get index -1, which selects the appended zero.
    counts, gains = (
        np.append(entries[name].to_numpy(), 0) for name in ("count", "gain")
    )
    gains, responses = _quantize(gains), []
    for chunk in pieces(requests):
        windows, is_unranked = layout.unpack(chunk)
        text_ids = _unpack_owners(chunk["owners"])
        lengths = max_suffix_lengths(windows)
        word_counts = np.zeros(len(lengths), np.int64)
        unranked = np.flatnonzero(is_unranked.values)
        word_counts[unranked] = counts[keys.get_indexer(windows[-1, unranked])]
        has_count = word_counts > 0

        token_gains = np.zeros(len(lengths))
        positions = np.arange(len(lengths))
        for length, (ngrams, _) in enumerate(iter_suffix_keys(windows), 1):
            entry_indices = keys.get_indexer(ngrams[positions])
            token_gains[positions] += gains[entry_indices]
            # Stop at the first miss: the tree contains the suffix of each of its n-grams.
            positions = positions[(entry_indices >= 0) & (lengths[positions] > length)]

        is_first = np.diff(text_ids.values, prepend=-1) != 0
        is_first[text_ids.starts] = True
        distinct_ids = text_ids.where(is_first)
        text_gains = np.add.reduceat(token_gains, np.flatnonzero(is_first))
        response = {
            "block": chunk["block"],
            "tokens": text_ids.lengths,
            "owners": _pack_owners(distinct_ids),
            "gains": pa.ListArray.from_arrays(distinct_ids.bounds, text_gains),
            "word_owners": _pack_owners(text_ids.where(has_count)),
            "word_counts": text_ids.holding(word_counts).where(has_count).pack(),
            "texts": chunk["texts"],
        }
        responses.append(pa.table(response))
    return pa.concat_tables(responses) if responses else pa.table({})


def _aggregate_responses(replies: pa.Table) -> pa.Table:
    """Aggregate one block's lookup responses into per-text totals."""
    (rows,) = replies.combine_chunks().to_batches()
    texts = pa.RecordBatch.from_struct_array(rows["texts"].flatten())
    if rows["tokens"].sum() != texts["n_tokens"].sum():
        raise RuntimeError(
            "A task got other texts when it was run again. Store the texts first."
        )

    def sum_by_text(
        owners: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(owners, weights, len(texts))

    text_ids, word_text_ids = (
        _unpack_owners(rows[name]).values for name in ("owners", "word_owners")
    )
    log_counts = _quantize(np.log10(Sequences.unpack(rows["word_counts"]).values + 1))
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_tokens": texts["n_tokens"],
            "n_known": texts["n_known"].to_numpy() + sum_by_text(word_text_ids),
            "log_counts": texts["log_counts"].to_numpy()
            + sum_by_text(word_text_ids, log_counts),
            "gain": sum_by_text(text_ids, rows["gains"].flatten().to_numpy()),
        }
    )


def _quantize(terms: np.ndarray) -> np.ndarray:
    return np.ldexp(np.rint(np.ldexp(terms, _TERM_BITS)), -_TERM_BITS)


def _pack_owners(owners: Sequences) -> pa.Array:
    """Delta-encode and pack ascending sequences, keeping the first value of each as is."""
    deltas = np.diff(owners.values, prepend=0)
    starts = owners.starts[owners.lengths > 0]
    deltas[starts] = owners.values[starts]
    return owners.holding(deltas).pack()


def _unpack_owners(packed: pa.Array) -> Sequences:
    deltas = Sequences.unpack(packed)
    prefix_sums = np.append(0, np.cumsum(deltas.values))
    return deltas.holding(prefix_sums[1:] - deltas.spread(prefix_sums[deltas.starts]))
