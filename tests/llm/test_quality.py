import math
import random
import re

import duckdb
import pytest

from framelake.llm import quality, queries
from tests.llm.corpus import (
    COMMON_WORDS,
    collect_by_id,
    documents,
    generate_text,
    words,
)

# Synthetic low-quality texts: all caps, symbol noise and no stop words.
LOW_QUALITY_TEXTS = [
    generate_text("shout").upper(),
    generate_text("noise").replace(" ", "### "),
    " ".join(word for word in words("list", 300) if word not in COMMON_WORDS["en"]),
]


def jensen_shannon_distance(p, q):
    pairs = list(zip([*p, 1 - sum(p)], [*q, 1 - sum(q)]))
    return math.sqrt(
        sum(x * math.log2(2 * x / (a + b)) for a, b in pairs for x in (a, b) if x) / 2
    )


def test_quality_counts_match_duckdb(spark, tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.QUALITY_COUNTS_SQL)
    actual = queries.quality_verdicts(spark, tables).select(expected.columns).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


def test_quality_filter_matches_labels_without_python_udfs_or_shuffles(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Exchange", result_df._jdf.queryExecution().toString()
    )
    rows = result_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    evaluated = rows[~rows.base_failed]
    assert evaluated.kept[evaluated.quality == 1].mean() > 0.99
    assert evaluated.kept[evaluated.quality == 0].mean() < 0.1


def test_language_references_are_robust_to_spam(spark):
    clean_texts = [
        generate_text(i, lang=lang) for lang in ("en", "de") for i in range(30)
    ]
    texts = [*clean_texts, *LOW_QUALITY_TEXTS, *["buy now " * 100] * 14]
    docs_df = documents(
        spark, texts, langs=["en"] * 30 + [None] * 30 + ["en"] * 16 + ["xx"]
    )
    references = quality.fit_references(docs_df)
    assert [reference.lang for reference in references] == ["en", None]

    rows = collect_by_id(quality.evaluate_quality(docs_df, references))
    assert [i for i in sorted(rows) if rows[i].kept] == list(range(60))
    assert [rows[i].nearest_lang for i in (0, 30)] == ["en", None]
    assert collect_by_id(quality.fit_and_judge(docs_df)) == rows


def test_rare_language_keeps_its_reference_in_large_corpus(spark):
    langs = ["en"] * 30 + ["de"] * 12
    docs_df = documents(
        spark,
        [generate_text(i, lang=lang) for i, lang in enumerate(langs)],
        langs=langs,
    )
    filler_df = spark.range(100, 20_000).selectExpr(
        "id", "'the of and to a'", "'en'", "'web'", "15"
    )
    rows = collect_by_id(
        quality.fit_and_judge(docs_df.union(filler_df)).filter("lang = 'de'")
    )
    assert [(row.kept, row.nearest_lang) for row in rows.values()] == [
        (True, "de")
    ] * 12


def test_language_without_reference_falls_back_to_character_distribution(spark):
    texts = [
        *(generate_text(i) for i in range(30)),
        generate_text("lone", lang="de"),
        *LOW_QUALITY_TEXTS[:2],
    ]
    rows = collect_by_id(
        quality.fit_and_judge(documents(spark, texts, langs=["en"] * 30 + ["de"] * 3))
    )
    assert [rows[i].kept for i in (30, 31, 32)] == [True, False, False]
    assert (rows[30].nearest_lang, rows[30].word_distance) == (None, None)


def test_joined_and_inlined_references_give_same_results(spark, monkeypatch):
    langs = [None, *(f"l{i}" for i in range(quality.INLINED_LANGUAGES + 5))] * 10 + [
        "lone"
    ]
    docs_df = documents(
        spark, [generate_text(i) for i in range(len(langs))], langs=langs
    )
    joined_rows = collect_by_id(quality.fit_and_judge(docs_df))
    assert [joined_rows[i].nearest_lang for i in range(len(langs))] == [
        *langs[:-1],
        None,
    ]
    monkeypatch.setattr(quality, "INLINED_LANGUAGES", len(langs))
    assert collect_by_id(quality.fit_and_judge(docs_df)) == joined_rows


def test_repeated_word_count_matches_brute_force(spark):
    rng = random.Random(0)
    token_lists = [rng.choices("abcd", k=length % 40) for length in range(200)]
    rows = collect_by_id(
        quality.evaluate_quality(
            documents(spark, [" ".join(tokens) for tokens in token_lists]), []
        )
    )
    for doc_id, tokens in enumerate(token_lists):
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        repeat_starts = [
            start
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
        ]
        assert rows[doc_id].n_repeat_words == len(
            {start + i for start in repeat_starts for i in range(3)}
        )


def test_distances_match_jensen_shannon_and_are_null_for_short_texts(spark):
    reference = quality.LanguageReference(
        "en", [0.2, 0.1, 0.05, 0.0], ["a", "b", "c"], [0.3, 0.1, 0.1]
    )
    docs_df = documents(spark, ["a a b Éé 1, #", "a b"])
    rows = collect_by_id(
        quality.evaluate_quality(docs_df, [reference], min_chars=4, min_words=3)
    )
    class_shares = [5 / 13, 1 / 13, 1 / 13, 1 / 13]
    word_shares = [2 / 6, 1 / 6, 0]
    assert rows[0].class_distance == pytest.approx(
        jensen_shannon_distance(class_shares, reference.class_shares)
    )
    assert rows[0].word_distance == pytest.approx(
        jensen_shannon_distance(word_shares, reference.word_shares)
    )
    assert (rows[1].class_distance, rows[1].word_distance) == (None, None)
