"""Toxicity scoring with a recurrent network over every sliding window of a text.

The network is trained on a bounded sample of labelled documents and then broadcast, so scoring
takes a single pass over the texts with no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake import storage
from framelake.llm import columns
from framelake.llm.toxicity_model import ToxicityModel, train


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 6 * 2**20,
) -> ToxicityModel | None:
    """Train on the documents that have a ``toxic`` value of 1 or 0 in ``labels``.

    For each class, sample up to ``max_examples`` untruncated texts, ordered by ID hash and
    totalling at most ``max_bytes``. Texts are deduplicated. Null labels and labels with no matching
    document are ignored, and conflicting labels resolve to toxic. Return None unless both classes
    have examples.
    """
    doc_labels = labels.select("doc_id", (F.col("toxic") != 0).alias("toxic")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels, metrics = storage.materialize_with_metrics(
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi"),
        toxic=F.count_if("toxic"),
    )
    clean_sample, toxic_sample = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        for label in (False, True)
    )
    texts = docs.select("doc_id", columns.sanitize_text().alias("text"))
    sampled_texts = texts.join(F.broadcast(clean_sample.union(toxic_sample)), "doc_id")
    deduplicated = sampled_texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = _collect_bounded(deduplicated, max_examples, max_bytes)

    is_toxic = examples["toxic"].to_numpy()
    if len(np.unique(is_toxic)) < 2:
        return None
    return train(
        examples["text"].combine_chunks(), is_toxic, metrics["toxic"] / metrics["rows"]
    )


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score``, the highest toxicity probability (0 to 1) among each text's windows.

    Only the text column is read. Texts with no words score 0, as do all texts if ``model`` is None.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    spark = docs.sparkSession
    scorer = partial(_score_texts, spark.sparkContext.broadcast(model))
    score_col = columns.map_texts(spark, scorer, "double", "row.text")
    return columns.unpack_with_fields(
        columns.packed(docs), F.struct(score_col.alias("score"))
    )


def _collect_bounded(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Collect the example sizes first, then collect only the texts that fit within the limits."""
    with_sizes = examples.withColumns(
        {"rank": F.xxhash64("text"), "size": F.octet_length("text")}
    )
    candidates = storage.materialize(with_sizes.filter(F.col("size") <= max_bytes))
    sizes = candidates.drop("text").orderBy("rank").limit(2 * max_examples).toPandas()
    selected = sizes["rank"][sizes.groupby("toxic")["size"].cumsum() <= max_bytes]
    ranks = examples.sparkSession.createDataFrame(
        pa.table({"rank": selected.to_numpy(np.int64)})
    )
    return candidates.join(F.broadcast(ranks), "rank").toArrow().sort_by("rank")


def _score_texts(model: Broadcast, texts: pa.Array) -> pa.Array:
    return pa.array(model.value.score(texts))
