import duckdb

from framelake.llm import queries
from framelake.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import documents

BOILERPLATE_LINE = "All rights reserved."


def test_repeated_lines_query_matches_reference_sql(spark, tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.REPEATED_LINES_SQL).fetchall()
    assert sorted(
        map(tuple, queries.repeated_lines(spark, tables).collect())
    ) == sorted(expected)


def test_repeated_line_is_kept_only_in_first_document(spark):
    docs_df = documents(
        spark,
        [
            f"{BOILERPLATE_LINE}\nown line number {i}\n{BOILERPLATE_LINE}"
            for i in range(3000)
        ],
    )
    texts = {row.doc_id: row.text for row in drop_repeated_lines(docs_df).collect()}
    assert texts.pop(0) == f"{BOILERPLATE_LINE}\nown line number 0\n{BOILERPLATE_LINE}"
    assert texts == {i: f"own line number {i}" for i in range(1, 3000)}


def test_documents_are_counted_by_distinct_id(spark):
    docs_df = documents(
        spark,
        [
            BOILERPLATE_LINE,
            BOILERPLATE_LINE,
            f"x\n{BOILERPLATE_LINE}",
            BOILERPLATE_LINE,
            BOILERPLATE_LINE,
        ],
        ids=[1, 1, 2, 2, None],
    )

    def collect_deduplicated(min_documents):
        rows = drop_repeated_lines(docs_df, min_documents).collect()
        return sorted((row.doc_id or 0, row.text) for row in rows)

    assert collect_deduplicated(2) == [
        (0, ""),
        (1, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (2, ""),
        (2, "x"),
    ]
    assert all(BOILERPLATE_LINE in text for _, text in collect_deduplicated(3))
