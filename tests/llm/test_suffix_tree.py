import math
import random
import re
import zlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest

from framelake import storage
from framelake.llm import ngram_buckets, queries, suffix_tree
from framelake.llm.suffix_tree import DISCOUNT, PRIOR_DRAWS
from framelake.llm.words import Sequences
from tests.llm.corpus import collect_by_id, documents

END_TOKEN = b" "


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()), END_TOKEN]


def fit_reference_model(texts, depth=3, min_count=8):
    """Fit a pure-Python suffix tree and return its probability function, vocabulary and states."""
    counts = Counter()
    for text in texts:
        tokens = (END_TOKEN, *tokenize(text))
        ends = range(2, len(tokens) + 1)
        counts.update(
            tokens[end - n : end]
            for end in ends
            for n in range(1, depth + 2)
            if n <= end
        )
    vocabulary = [ngram[0] for ngram in counts if len(ngram) == 1]
    denominator = sum(counts[word,] + 1 for word in vocabulary) + 1

    def get_frequent_successors(context):
        return [word for word in vocabulary if counts[*context, word] >= min_count]

    @cache
    def smoothed_prob(context, word):
        if not context:
            return (counts[word,] + 1) / denominator
        backoff_prob = smoothed_prob(context[1:], word)
        if word in get_frequent_successors(context):
            discounted_count = counts[*context, word] - DISCOUNT
            return (discounted_count + PRIOR_DRAWS * backoff_prob) / (
                counts[context] + PRIOR_DRAWS
            )
        remaining_mass = 1 - sum(
            smoothed_prob(context, other) for other in get_frequent_successors(context)
        )
        backoff_mass = 1 - sum(
            smoothed_prob(context[1:], other)
            for other in get_frequent_successors(context)
        )
        return backoff_prob * remaining_mass / backoff_mass

    def diverges_from_suffix(context):
        total = counts[context]
        words = get_frequent_successors(context)
        cells = [
            (counts[*context, word], smoothed_prob(context[1:], word)) for word in words
        ]
        cells.append((total - sum(n for n, _ in cells), 1 - sum(p for _, p in cells)))
        return words and sum(
            n * math.log(n / total / p) for n, p in cells if n
        ) > 2 * len(words)

    divergent_contexts = [
        context
        for context in list(counts)
        if len(context) <= depth and diverges_from_suffix(context)
    ]
    states = {
        context[start:]
        for context in divergent_contexts
        for start in range(len(context))
    }

    def probability(context, word):
        while context and context not in states:
            context = context[1:]
        return smoothed_prob(context, word)

    return probability, vocabulary, states


def test_scores_match_reference_model(spark):
    rng = random.Random(3)
    phrases = ["a b c d", "E b c f", "g", "h", "b", "c"]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(12))) for _ in range(200)]
    texts += [f"rare{i % 5} a" for i in range(12)]
    probability, vocabulary, states = fit_reference_model(texts)
    assert (b"a", b"b", b"c") in states and (b"g", b"h", b"g") not in states
    for state in states:
        assert sum(
            probability(state, word) for word in [*vocabulary, None]
        ) == pytest.approx(1)

    eval_texts = [*texts, "unknown a b c f", "unknown " * 2000]
    tree = suffix_tree.fit(documents(spark, texts))
    rows = collect_by_id(suffix_tree.score(documents(spark, eval_texts), tree))
    for doc_id, text in enumerate(eval_texts):
        tokens = (END_TOKEN, *tokenize(text))
        log_probs = (
            math.log10(probability(tokens[max(0, i - 3) : i], tokens[i]))
            for i in range(1, len(tokens))
        )
        assert rows[doc_id].score == pytest.approx(sum(log_probs))


def test_base_scores_are_exact_and_context_improves_held_out_scores(
    spark, tables, texts
):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        t for doc_id in texts.keys() - held_out_ids for t in tokenize(texts[doc_id])
    )
    total = counts.total()
    rows = collect_by_id(queries.language_model_scores(spark, tables))
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected = (
            doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(base_score),
        )
        assert rows[doc_id][1:6] == expected
    if len(held_out_ids) > 100:
        assert sum(
            rows[i].score > rows[i].base_score for i in held_out_ids
        ) > 0.8 * len(held_out_ids)


def test_rare_phrase_is_not_pruned_in_large_corpus(spark):
    filler_df = spark.range(900).selectExpr("repeat('x ', 10000) AS text")
    phrases_df = documents(spark, ["open sesame"] * 8)
    tree = suffix_tree.fit(filler_df.union(phrases_df.select("text")))
    assert tree.train_tokens > 9_000_000
    unigram_prob = 9 / (tree.train_tokens + tree.distinct_tokens + 1)
    row = suffix_tree.score(phrases_df, tree).first()
    assert row.score - row.base_score > math.log10(
        (8 - DISCOUNT) / (8 + PRIOR_DRAWS) / unigram_prob
    )


def test_scores_are_independent_of_broadcast_limit(spark, monkeypatch):
    rng = random.Random(5)
    phrases = ["a b c d", "e b c f", *(f"w{i}" for i in range(20))]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(40))) for _ in range(300)]
    train_df = documents(spark, texts)
    eval_df = documents(spark, [*texts, "unknown a b c f " * 500])
    expected = collect_by_id(suffix_tree.score(eval_df, suffix_tree.fit(train_df)))
    monkeypatch.setattr(suffix_tree, "BROADCAST_ROWS", 4)
    monkeypatch.setattr(suffix_tree, "SCREEN_CELLS", 1)
    actual = collect_by_id(suffix_tree.score(eval_df, suffix_tree.fit(train_df)))
    for doc_id, row in expected.items():
        assert tuple(actual[doc_id]) == pytest.approx(tuple(row))


def test_scoring_above_broadcast_limit_writes_no_intermediate_files(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(7)
    phrases = ["a b c d", "e b c f", "g", "h"]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(200)]
    probability, _, _ = fit_reference_model(texts)
    monkeypatch.setattr(suffix_tree, "BROADCAST_ROWS", 32)
    docs_df = documents(spark, texts)
    tree = suffix_tree.fit(docs_df)
    assert tree.ngrams.count() > suffix_tree.BROADCAST_ROWS

    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_BUCKET", 50)
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    rows = collect_by_id(suffix_tree.score(docs_df, tree))
    assert not list(tmp_path.iterdir())
    for doc_id, text in enumerate(texts):
        tokens = (END_TOKEN, *tokenize(text))
        log_probs = (
            math.log10(probability(tokens[max(0, i - 3) : i], tokens[i]))
            for i in range(1, len(tokens))
        )
        assert rows[doc_id].score == pytest.approx(sum(log_probs))


def test_frequent_phrase_does_not_skew_buckets_and_windows_are_compact(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(5000)]
    texts = [
        " ".join(rng.choices(words, k=500)) + " of the same" * 200 for _ in range(200)
    ]
    layout = suffix_tree.fit(documents(spark, texts)).layout
    tokens = ngram_buckets.tokenize(pa.array(texts)).values
    rows, positions, _ = layout.deal(tokens)
    assert sorted(positions.values) == list(range(len(tokens)))
    assert positions.lengths.max() < 2 * len(tokens) / layout.buckets
    assert pa.record_batch(rows).nbytes < 8 * len(tokens)


@pytest.mark.parametrize(
    "lists", [[[], []], [[7], [0, 127, 128], [], [16_383, 16_384, 2**63 - 1]]]
)
def test_packed_sequences_round_trip_at_any_slice_offset(lists):
    packed = Sequences.from_arrow(pa.array(lists, pa.list_(pa.int64()))).pack()
    for start in range(len(lists)):
        assert Sequences.unpack(packed[start:]).to_arrow().to_pylist() == lists[start:]
