"""Document quality classifier: a factorisation machine over word, structure and metadata features.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each shard of examples
updates the same starting parameters in a separate task, and Spark averages the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    log2,
    pmod,
    rint,
    signum,
    size,
)
from pyspark.sql.types import NumericType

from trailmart.llm import documents, factorisation
from trailmart.llm.arrays import to_list_array
from trailmart.llm.examples import sample_labelled_docs
from trailmart.llm.factorisation import SGDOptimizer, Features
from trailmart.llm.text_features import extract_text_features
from trailmart.llm.words import slice_batches
from trailmart.runtime import materialize

Batches = Iterator[pa.RecordBatch]

_FEATURES_PER_SHARD = 1_000_000


@dataclass(frozen=True)
class QualityModel:
    parameters: np.ndarray
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, for each input row.

        Null text is treated as empty, and null metadata as a separate category. A row's score
        depends only on its own text and metadata.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(self.parameters)

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                features = _extract_features(batch, broadcast_params.value.shape[1])
                scores = factorisation.probability(
                    factorisation.compute_logits(broadcast_params.value, features)
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return _select_inputs(docs, self.metadata).mapInArrow(
            score_batches, "doc_id long, score double"
        )


@dataclass(frozen=True)
class QualityTrainer:
    """Trains a `QualityModel`. The result is independent of input partitioning and row order.

    If there are no training examples, the model scores every document 0.5.

    Attributes:
        metadata: Feature columns to use in addition to the text. Numeric values are bucketed on a
            log2 scale.
        max_examples: Maximum number of labelled documents to train on.
        slots: Size of the hashed feature space.
        rank: Number of latent factors per slot.
        rounds: Number of parameter averaging rounds.
        steps: Number of minibatches per shard in each round.
    """

    metadata: tuple[str, ...] = ()
    max_examples: int = 20_000
    slots: int = 1 << 16
    rank: int = 8
    rounds: int = 3
    steps: int = 200
    learning_rate: float = 0.5
    weight_decay: float = 1e-3

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "quality"
    ) -> QualityModel:
        sample = sample_labelled_docs(
            _select_inputs(docs, self.metadata), labels, label_col, self.max_examples
        )
        examples = materialize(
            sample.select("row.*", "label").mapInArrow(
                partial(_featurize_batches, n_slots=self.slots),
                "doc_id long, label int, slots array<int>, values array<float>",
            )
        )
        n_features = examples.agg(F.sum(size("slots"))).first()[0]
        parameters = np.zeros((1 + self.rank, self.slots), np.float32)
        if not n_features:
            return QualityModel(parameters, self.metadata)

        n_shards = math.ceil(n_features / _FEATURES_PER_SHARD)
        shards = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
        parameters[1:] = np.random.default_rng(0).normal(0, 0.05, parameters[1:].shape)
        for round_index in range(self.rounds):
            parameters = self._mix(shards, n_shards, parameters, round_index)
        return QualityModel(parameters, self.metadata)

    def _mix(
        self, shards: DataFrame, n_shards: int, parameters: np.ndarray, round_index: int
    ) -> np.ndarray:
        """Run one round of parameter mixing and return the averaged parameters.

        The driver collects at most one row per slot, regardless of the number of examples.
        """
        delta_cols = [f"change_{row}" for row in range(len(parameters))]
        optimizer = SGDOptimizer(
            self.steps,
            self.learning_rate / (1 + round_index),
            self.weight_decay,
            round_index,
        )

        def compute_deltas(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("doc_id")
            delta = (
                optimizer.run(
                    parameters, _load_features(shard), shard["label"].to_numpy()
                )
                - parameters
            )
            slots = np.flatnonzero(delta.any(axis=0))
            return pa.table([slots, *delta[:, slots]], ["slot", *delta_cols])

        schema = ", ".join(["slot long", *(f"{name} float" for name in delta_cols)])
        summed_deltas = (
            shards.groupBy("shard")
            .applyInArrow(compute_deltas, schema)
            .groupBy("slot")
            .sum(*delta_cols)
        )
        slots, *totals = (
            column.to_numpy() for column in summed_deltas.toArrow().columns
        )
        averaged = parameters.copy()
        averaged[:, slots] += np.stack(totals) / n_shards
        return averaged


def _select_inputs(docs: DataFrame, metadata_cols: tuple[str, ...]) -> DataFrame:
    def encode_metadata(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = value.cast("double")
            value = signum(value) * rint(log2(F.abs(value) + 1))
        return concat_ws("=", lit(name), value.cast("string"))

    metadata_features = array(*map(encode_metadata, metadata_cols)).cast(
        "array<string>"
    )
    return docs.select(
        documents.doc_id(), documents.text(), metadata_features.alias("metadata")
    )


def _extract_features(batch: pa.RecordBatch, n_slots: int) -> Features:
    return Features(*extract_text_features(batch["text"], batch["metadata"], n_slots))


def _featurize_batches(batches: Batches, n_slots: int) -> Batches:
    for batch in slice_batches(batches):
        slots, values, counts = _extract_features(batch, n_slots)
        rows = batch.select(["doc_id", "label"]).append_column(
            "slots", to_list_array(slots, counts)
        )
        yield rows.append_column("values", to_list_array(values, counts))


def _load_features(examples: pa.Table) -> Features:
    slots, values = (examples[name].combine_chunks() for name in ("slots", "values"))
    columns = slots.flatten(), values.flatten(), slots.value_lengths()
    return Features(*(column.to_numpy() for column in columns))
