import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from framelake.llm import near_dedup, order_minhash
from framelake.llm.alignment import edit_distance_within
from framelake.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from framelake.llm.words import Words
from tests.llm.corpus import documents, generate_text, words


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        prev_row, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_cluster_ids(texts):
    shingles = [
        Counter(tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))) for t in texts
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        a, b = shingles[i], shingles[j]
        if (
            cluster_ids[i] != cluster_ids[j]
            and (a & b).total() / (a | b).total() >= 0.8
        ):
            if 5 * levenshtein(texts[i], texts[j]) <= max(len(texts[i]), len(texts[j])):
                min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


def apply_random_edits(tokens, rng, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = [f"w{rng.random()}"] * rng.randint(0, 1)
    return tokens


def compute_cluster_ids(spark, texts, **config_overrides):
    docs_df = documents(spark, [*map(" ".join, texts)])
    rows = duplicate_classes(docs_df, NearDedupConfig(**config_overrides)).collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return [row.class_id for row in sorted(rows)]


@given(*[st.lists(st.integers(0, 2), max_size=14)] * 2, st.integers(0, 15))
@settings(deadline=None, max_examples=500)
def test_banded_edit_distance_matches_full_levenshtein(a, b, max_distance):
    distance = levenshtein(a, b)
    actual = edit_distance_within(np.array(a), np.array(b), max_distance)
    assert actual == (distance if distance <= max_distance else None)


def test_signatures_are_sensitive_to_order_and_repetition():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    combined = f"{first} {second} "
    texts = [combined, combined, f"{second} {first}", combined * 3]
    shingles = order_minhash.labelled_shingles(Words(pa.array(texts)).hashes(), 5)
    signatures = order_minhash.signatures(shingles, 400, 4)
    identical_score, swapped_score, repeated_score = (
        signatures[0] == signatures[1:]
    ).mean(1)
    assert identical_score == 1 and 0.05 < swapped_score < 0.2 and repeated_score < 0.05


def test_clusters_match_all_pairs_reference(spark):
    rng = random.Random(7)
    texts = [[], [], ["a"], ["a", "b"], ["a"] * 40, ["a"] * 44, ["a"] * 90]
    for seed in range(6):
        variants = [words(seed, 80)]
        for _ in range(20):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randint(0, 4))
            )
        texts += [*variants, variants[0][40:] + variants[0][:40]]
    texts += [
        words("passage", 60) + words(f"own {i}", rng.randint(4, 14)) for i in range(60)
    ]
    rng.shuffle(texts)
    expected = reference_cluster_ids(texts)
    assert 20 < len(set(expected)) < len(texts) - 60
    assert compute_cluster_ids(spark, texts, block_bytes=8000) == expected
    assert (
        compute_cluster_ids(spark, texts, block_bytes=8000, crowded_texts=1) == expected
    )


def test_shared_passage_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    entry_counts = []
    original_links = near_dedup._links

    def links_spy(entries_df, *args):
        entry_counts.append(entries_df.count())
        return original_links(entries_df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    texts = [words("passage", 170) + words(seed, 30) for seed in range(1500)]
    assert compute_cluster_ids(spark, texts, crowded_texts=4) == list(range(1500))
    assert entry_counts[-1] < 300


def test_handles_large_cluster_and_long_text(spark):
    rng = random.Random(1)
    original = words(1, 150)
    long_text = words(2, 100_000)
    variants = [
        apply_random_edits(original, rng, rng.randint(0, 3)) for _ in range(2000)
    ]
    assert (
        compute_cluster_ids(
            spark, [*variants, long_text, apply_random_edits(long_text, rng, 500)]
        )
        == [0] * 2000 + [2000] * 2
    )


def test_keeps_one_row_per_cluster(spark):
    texts = [
        generate_text(1),
        generate_text(1),
        generate_text(1).upper(),
        None,
        "",
        generate_text(2),
        generate_text(3),
    ]
    rows = drop_near_duplicates(
        documents(spark, texts, ids=[5, 5, None, 8, 9, None, 5])
    ).collect()
    expected = [
        (5, generate_text(1)),
        (8, None),
        (None, generate_text(2)),
        (5, generate_text(3)),
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
