import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

# Synthetic test data: none of these addresses or numbers is real.
PII_TEXTS = [
    "a@b.c_d@e.f x@y..z .@-.- no@dot @@ é😀 jo.doe+x@mail.example.com.",
    "1.2.3.4.5.6.7.8 256.1.1.1 0000255.0.0.1 1.2.3 9.1.2.3.999 "
    + "0" * 5000
    + ".1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 1 4111111111111111 or 4111111111111111--7",
    "+1 (555) 555-0100 (+4111111111111 11) +12 +1.555.555.0100.. ++49 30 1234567-",
]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write document and benchmark tables that mix edge cases with regular texts."""
    shared_line = "  Shared LINE of text\t"
    texts = [
        *EDGE_CASE_TEXTS,
        *PII_TEXTS,
        f"{shared_line}\nshort\n{shared_line}\nÉcole du nord",
        "shared line of text\r\nshort\nécole du nord\n",
        "\n".join(generate_text(seed, 50) for seed in range(2000)),
        "x" * 300_000 + " " * 300_000 + "@",
        *(generate_text(seed) for seed in range(20)),
    ]
    dataset_dir = tmp_path_factory.mktemp("odd texts")
    documents = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
    }
    pq.write_table(pa.table(documents), dataset_dir / "documents.parquet")
    benchmark = {"item_id": [1, 2, None], "text": [generate_text("item", 30), None, ""]}
    pq.write_table(pa.table(benchmark), dataset_dir / "benchmark.parquet")
    return str(dataset_dir)


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(tables):
    rows = pq.read_table(f"{tables}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}
