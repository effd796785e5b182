"""Test all operators and stages on nulls, duplicates, column name collisions and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from framelake.llm import (
    bpe,
    decontamination,
    line_dedup,
    near_dedup,
    pii,
    quality,
    suffix_tree,
    toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

INTERNAL_COLUMN_NAMES = [
    "row",
    "row_key",
    "words",
    "node",
    "members",
    "salt",
    "lines",
    "count",
    "a.b `c",
]
OUTPUT_COLUMN_NAMES = [
    "score",
    "spans",
    "n_lines",
    "coverage",
    "token_ids",
    "KEPT",
    "class_id",
    "toxic",
]


def make_toxicity_labels(docs):
    return docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")


def make_benchmark_items(docs):
    return docs.filter("length(text) < 2000").withColumn("item_id", F.col("doc_id"))


OPERATORS = {
    "toxicity": lambda docs: toxicity.score(
        docs, toxicity.fit(docs, make_toxicity_labels(docs))
    ),
    "pii": pii.find_personal_data,
    "line_dedup": line_dedup.drop_repeated_lines,
    "decontamination": lambda docs: decontamination.flag_contaminated(
        docs, make_benchmark_items(docs)
    ),
    "bpe": lambda docs: bpe.decode(bpe.encode(docs, bpe.Tokenizer()), bpe.Tokenizer()),
    "suffix_tree": lambda docs: suffix_tree.score(docs, suffix_tree.fit(docs)),
    "quality": lambda docs: quality.evaluate_quality(
        docs, quality.fit_references(docs)
    ),
    "quality_of_corpus": quality.fit_and_judge,
    "near_dedup": near_dedup.duplicate_classes,
}


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1),
        generate_text(1),
        generate_text(2),
        generate_text(3, 40_000),
        "broken",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 20, 20, None, 21]
    df = documents(spark, texts, ids, langs=[None] * len(texts))
    invalid_utf8 = F.when(
        F.col("doc_id") == 21, F.unhex(F.lit("61FFC3")).cast("string")
    )
    extra_columns = [
        F.lit("extra").alias(name)
        for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    ]
    null_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("long"),
    }
    return df.withColumns(
        {"text": F.coalesce(invalid_utf8, "text"), **null_columns}
    ).select("*", *extra_columns)


def run_on_full_and_empty(operator, docs):
    with ThreadPoolExecutor() as pool:
        return list(pool.map(lambda df: operator(df).collect(), [docs, docs.limit(0)]))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(docs, name):
    rows, empty_result = run_on_full_and_empty(OPERATORS[name], docs)
    assert empty_result == []
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    columns = rows[0].__fields__
    assert len({name.lower() for name in columns}) == len(columns)
    if "source" in columns:
        assert all(rows[0][name] == "extra" for name in INTERNAL_COLUMN_NAMES)


@pytest.mark.parametrize(
    ("stage", "count"), list(zip(corpus_pipeline.STAGES, [4, 13, 9, 13, 13]))
)
def test_stage_handles_edge_case_rows(spark, docs, odd_dir, stage, count):
    name, stage_fn = stage
    rows, empty_result = run_on_full_and_empty(
        lambda df: stage_fn(spark, df, odd_dir), docs
    )
    assert (len(rows), empty_result) == (count, [])
    assert name == "byte_bpe" or rows[0].__fields__ == corpus_pipeline.DOCUMENT_COLUMNS
