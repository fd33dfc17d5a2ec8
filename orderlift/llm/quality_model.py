"""Document quality scoring with a factorization machine (Rendle, ICDM 2010).

Features are hashed words, structural text statistics and optional metadata columns. Pairwise
feature interactions are modeled with low-rank factors, and scoring is linear in document length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderlift.llm.documents import PassthroughColumns, text_or_empty
from orderlift.llm.execution import make_batched_udf, bounded_sample, settle
from orderlift.llm.kernels.factorisation import TrainingConfig, predict_probabilities
from orderlift.llm.kernels.text_features import (
    FEATURES_TYPE,
    NUM_FEATURE_SLOTS,
    features,
)

SHARD_ROWS = 1_024


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size model parameters and the metadata columns required for scoring."""

    parameters: np.ndarray
    metadata: Sequence[str]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    max_examples: int = 16_384,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on up to ``max_examples`` documents, joined to a binary ``label`` on ``doc_id``.

    Examples are sampled by hash and stay on the executors. Training uses iterative parameter mixing
    (McDonald, Hall and Mann, NAACL 2010): each shard runs gradient descent from the same
    parameters, and the results are averaged after every epoch.

    Null labels and null ids are ignored. Multiple labels for an id are averaged, and duplicate
    documents for an id are resolved by keeping the lexicographically smallest text. With no
    training examples, all scores are about 0.5.
    """
    valid_labels_df = labels.select("doc_id", F.col("label").cast("double")).dropna()
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.avg("label").alias("label")
    )
    sampled_labels_df = bounded_sample(mean_labels_df, max_examples)
    passthrough = PassthroughColumns(docs)
    # The sample size is bounded, so broadcast it to avoid shuffling text for this join.
    grouped_docs = passthrough.rows.join(
        F.broadcast(sampled_labels_df), "doc_id"
    ).groupBy("doc_id", "label")
    inputs_df = grouped_docs.agg(
        F.min(_build_model_inputs(passthrough, metadata)).alias("inputs")
    )
    feature_vector = make_batched_udf(features, FEATURES_TYPE)(F.col("inputs"))
    examples_df = settle(
        inputs_df.select("doc_id", "label", feature_vector.alias("features"))
    )

    parameters = training.start(NUM_FEATURE_SLOTS)
    if num_shards := math.ceil(examples_df.count() / SHARD_ROWS):
        shard_id = F.pmod(F.hash("doc_id"), F.lit(num_shards))
        sharded_df = examples_df.withColumn("shard", shard_id).repartitionById(
            num_shards, "shard"
        )
        for epoch in range(training.passes):
            parameters = _train_epoch(sharded_df, parameters, training, epoch)
    return QualityModel(parameters, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability that a document's label is 1.

    The score depends only on the row's text and metadata, so identical rows get the same score.
    Null text is treated as empty, and null metadata as a separate category. No shuffle is needed.
    """
    passthrough = PassthroughColumns(docs)
    parameters = model.parameters
    score_udf = make_batched_udf(
        lambda batch: pa.array(predict_probabilities(parameters, features(batch))),
        "double",
    )
    return passthrough.restore(
        passthrough.rows,
        score=score_udf(_build_model_inputs(passthrough, model.metadata)),
    )


def _build_model_inputs(
    passthrough: PassthroughColumns, metadata: Sequence[str]
) -> Column:
    """Return a struct of the text and one token per metadata column, log-bucketing numeric values."""

    def build_token(column_name: str) -> Column:
        value = passthrough.column(column_name)
        if isinstance(passthrough.rows.select(value).schema[0].dataType, NumericType):
            value = F.signum(value) * F.ceil(F.log2(F.abs(value.cast("double")) + 1))
        return F.concat_ws("=", F.lit(column_name), value.cast("string"))

    tokens = F.array(*map(build_token, metadata)).cast("array<string>")
    return F.struct(text_or_empty().alias("text"), tokens.alias("metadata"))


def _train_epoch(
    examples_df: DataFrame, parameters: np.ndarray, training: TrainingConfig, epoch: int
) -> np.ndarray:
    """Train each shard for one epoch and average the parameters, weighted by shard row count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        updated_parameters = training.descend(
            parameters, shard.sort_by("doc_id"), epoch
        )
        columns = [shard["shard"][:1], [len(shard)], [updated_parameters.tobytes()]]
        return pa.table(columns, ["shard", "size", "model"])

    results_df = examples_df.groupBy("shard").applyInArrow(
        train_shard, "shard int, size long, model binary"
    )
    _, shard_sizes, serialized_models = zip(*sorted(results_df.collect()))
    shard_parameters = [
        np.frombuffer(buffer, parameters.dtype).reshape(parameters.shape)
        for buffer in serialized_models
    ]
    return np.average(shard_parameters, axis=0, weights=shard_sizes).astype(
        parameters.dtype
    )
