"""Document toxicity scoring with a bag-of-subwords classifier trained on a bounded sample."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, sha2, xxhash64

from tradeshelf.llm.batches import add_computed_columns, broadcast, slice_batches
from tradeshelf.llm.subword_model import SubwordModel, TrainingConfig, fit
from tradeshelf.llm.tables import store
from tradeshelf.operators.dedup import keep_first


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the training sample: the number of labelled documents and the total bytes of their full texts."""

    documents: int = 5000
    text_bytes: int = 16 * 2**20


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model on the ``text`` of the documents that appear in ``labels`` (``doc_id``, ``toxic``).

    Sampling uses a hash of the id, so it does not depend on partitioning. Labels other than 0 and 1, null ids, and null
    or empty texts are ignored. A document with both labels is treated as toxic, and identical texts are deduplicated.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(expr("max(int(toxic)) AS label"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    non_toxic, toxic = (
        doc_labels.filter(f"label = {label}").orderBy("draw").limit(bound.documents)
        for label in (0, 1)
    )
    valid_docs = documents.select("doc_id", "text").filter(
        octet_length("text").between(1, bound.text_bytes)
    )
    texts = keep_first(
        valid_docs.join(F.broadcast(non_toxic.union(toxic)), "doc_id"),
        ["doc_id"],
        ["text"],
    )
    texts = store(texts, "training-texts")

    text_sizes = texts.groupBy("label", sha2("text", 256)).agg(
        F.min("draw").alias("draw"), F.max(octet_length("text")).alias("size")
    )
    cumulative_sizes = text_sizes.selectExpr(
        "draw", "sum(size) OVER (PARTITION BY label ORDER BY draw) AS so_far"
    )
    within_limit = F.broadcast(
        cumulative_sizes.filter(col("so_far") <= bound.text_bytes)
    )
    sample = (
        texts.join(within_limit, "draw", "left_semi")
        .select("draw", "label", "text")
        .toArrow()
        .sort_by("draw")
    )
    return fit(
        [
            (batch["text"], batch["label"].to_numpy())
            for batch in slice_batches(sample.to_batches())
        ],
        config,
    )


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted``, 1 if ``score >= 0.5`` else 0.

    Existing columns with those names are overwritten. Scores depend only on the text, so duplicate rows get the same
    score. Null and empty texts are scored from the model's bias alone. Empty input produces empty output.
    """
    broadcast_model = broadcast(documents.sparkSession, model)

    def score_batch(texts: pa.Array) -> dict:
        scores = broadcast_model.value.score(texts)
        return {"score": scores, "predicted": (scores >= 0.5).astype(int)}

    return add_computed_columns(
        documents, ["text"], score_batch, "score double, predicted int"
    )
