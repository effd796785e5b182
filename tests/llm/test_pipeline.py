import corpus_pipeline
from framelake.llm import bpe
from tests.llm.corpus import documents, generate_text


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    boilerplate = "Subscribe to our letter today."
    benchmark_text = generate_text("item", 30)
    clean_texts = [generate_text(seed) for seed in range(12)]
    # Synthetic texts that give each stage something to remove.
    dirty_texts = [
        generate_text("junk").replace(" ", "### "),
        f"{generate_text('first')}\n{boilerplate}",
        f"{boilerplate}\n{generate_text('second')}",
        f"{clean_texts[3]} Indeed.",
        f"{generate_text('leak')} {benchmark_text}",
    ]
    documents(spark, clean_texts + dirty_texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df = spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    tokenizer = bpe.Tokenizer()
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {row.doc_id: tokenizer.decode(row.token_ids).decode() for row in rows}
    assert texts == {
        **dict(enumerate(clean_texts)),
        13: dirty_texts[1],
        14: generate_text("second"),
    }
