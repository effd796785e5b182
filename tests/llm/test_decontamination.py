import random
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from framelake.llm.decontamination import find_leaks, flag_contaminated
from framelake.llm.tiling import tile
from framelake.llm.words import mix
from tests.llm.corpus import collect_by_id, documents, generate_text, words


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_at(i, j):
        length = 0
        for a, b in zip(item[i:], text[j:]):
            if a is None or a != b:
                break
            length += 1
        return i, j, length

    while True:
        matches = (
            match_at(i, j) for i, j in product(range(len(item)), range(len(text)))
        )
        i, j, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        item[i : i + length] = text[j : j + length] = [None] * length
        tiles.append((i, j, length))


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@given(*[st.lists(st.integers(1, 3), max_size=24)] * 2, st.integers(1, 4))
@settings(deadline=None)
def test_tiling_matches_greedy_reference(item, text, min_match):
    hashes = (mix(np.array(tokens, np.uint64)) for tokens in (item, text))
    assert tile(*hashes, min_match) == reference_greedy_tiling(item, text, min_match)


def test_find_leaks_matches_all_pairs_tiling(spark):
    rng = random.Random(1)
    items = [rng.choices("abcde", k=rng.randint(2, 16)) for _ in range(25)]
    items += [list("abcdeab") + rng.choices("abcde", k=9) for _ in range(5)]
    texts = [rng.choices("abcde", k=rng.randint(0, 60)) for _ in range(60)] + items
    expected = set()
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = reference_greedy_tiling(item, text, 4)
        if sum(length for *_, length in tiles) >= len(item) / 2:
            expected.add((doc_id, item_id, tuple(sorted(tiles))))

    docs_df = documents(spark, [*map(" ".join, texts)])
    benchmark_df = benchmark(spark, map(" ".join, items))
    leaks_df = find_leaks(docs_df.union(docs_df), benchmark_df.union(benchmark_df))
    actual = [
        (row.doc_id, row.item_id, tuple(map(tuple, row.tiles)))
        for row in leaks_df.collect()
    ]
    assert len(expected) > 50 and sorted(actual) == sorted(expected)


def test_flags_reordered_and_reformatted_passages(spark):
    item = words("item", 30)
    chunks = [" ".join(item[i : i + 6]) for i in range(0, 30, 6)]
    texts = [
        f"{generate_text(1, 50_000)} {' '.join(item)}",
        " meanwhile ".join(reversed(chunks)),
        ", ".join(item).upper(),
        f"{chunks[0]} {generate_text(2)}",
        generate_text(3),
        None,
    ]
    benchmark_df = benchmark(
        spark, [None, "", "too short", " ".join(item), " ".join(item)]
    )
    rows = collect_by_id(flag_contaminated(documents(spark, texts), benchmark_df))
    actual = [
        (rows[i].contaminated, rows[i].item_id, rows[i].coverage) for i in range(6)
    ]
    assert actual == [(True, 3, 1.0)] * 3 + [(False, None, 0.0)] * 3


def test_empty_benchmark_flags_no_documents(spark):
    result_df = flag_contaminated(
        documents(spark, [generate_text(1)]), benchmark(spark, [])
    )
    assert [row.contaminated for row in result_df.collect()] == [False]
