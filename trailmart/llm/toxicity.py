"""Toxic passage detection using maximal scoring segments of per-word log-odds.

Toxicity markers are scored by their log-odds under a Dirichlet prior, and all other words get the
same slightly negative background score. In clean text, segments scoring at least `s` then occur at
a rate of `K * exp(-lambda * s)` per word (Karlin and Altschul, 1990). This extreme-value
distribution determines which passages are significant in a text of any length. The text's score is
derived from the sum of their negative log E-values.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    desc,
    exp,
    explode,
    expr,
    inline,
    lit,
    log,
    log1p,
    percentile,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from trailmart.functions.aggregates import total
from trailmart.llm import documents
from trailmart.llm.arrays import mix_hashes
from trailmart.llm.examples import sample_labelled_docs
from trailmart.llm.segments import maximal_segments
from trailmart.llm.words import Words, slice_batches
from trailmart.operators.joins import broadcast_if_small
from trailmart.runtime import materialize

Batches = Iterator[pa.RecordBatch]

# A word's tokens are the word itself with a trailing space, plus its prefixes of these lengths.
# The prefixes let the model generalise from one form of a word to its other forms.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_NUM_FOLDS = 5
_ALL_FOLDS = -1
_HELD_OUT_FOLDS = range(_ALL_FOLDS, _NUM_FOLDS)
_FULL_WEIGHT = 100
_FULL_WEIGHT_WORDS = 1_000
_UNITS_PER_NAT = 10_000
_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the toxicity marker tokens, with a background score for all other words."""

    tokens: pa.Array
    log_odds: np.ndarray
    background: float

    def segments(self, words: Words) -> pa.Array:
        """Return each text's maximal scoring segments. A word takes its highest token score."""
        stems = (pc.utf8_slice_codeunits(words.vocabulary, 0, n) for n in _STEM_LENGTHS)
        tokens = pa.chunked_array(
            [pc.binary_join_element_wise(words.vocabulary, " ", ""), *stems]
        )
        indices = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        quantised = np.floor(
            np.append(self.log_odds, self.background) * _UNITS_PER_NAT
        ).astype(int)
        scores = (
            quantised[indices]
            .reshape(len(_STEM_LENGTHS) + 1, -1)
            .max(axis=0)[words.codes]
        )
        segments_per_text = [
            [
                (start, end, score / _UNITS_PER_NAT)
                for start, end, score in maximal_segments(text_scores)
            ]
            for text_scores in np.split(scores, words.offsets[1:-1])
        ]
        return pa.array(segments_per_text, pa.list_(_SEGMENT_TYPE))


@dataclass(frozen=True)
class NullDistribution:
    """Per-word rate of segments scoring at least `s` in clean text: `exp(log_rate - decay * s)`."""

    log_rate: float
    decay: float

    def passages(self, max_e_value: float) -> Column:
        """Return a row's significant `segments`, each with its log E-value given `n_words`."""

        def with_e_value(segment: Column) -> Column:
            log_e_value = (
                log("n_words") + self.log_rate - self.decay * segment["log_odds"]
            )
            return segment.withField("log_e_value", log_e_value)

        scored_segments = transform("segments", with_e_value)
        return F.filter(
            scored_segments,
            lambda passage: passage["log_e_value"] < math.log(max_e_value),
        )


@dataclass(frozen=True)
class Calibration:
    """Maps the evidence from a text's passages to its probability of being labelled toxic."""

    floor: float
    intercept: float
    slope: float

    def chance(self, evidence: Column) -> Column:
        return self.floor + (1 - self.floor) / (
            1 + exp(-self.intercept - self.slope * evidence)
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: NullDistribution
    max_e_value: float
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (toxicity probability), `n_words` and `passages` for each row.

        Each passage has a `start`, an exclusive `end`, `log_odds` and `log_e_value`. Offsets count
        only words that contain a letter or digit. Null and empty texts have no passages and so get
        the minimum score. A row's score depends only on its own text.
        """
        scored = self._scored(documents.select_id_and_text(docs))
        return scored.select("doc_id", "score", "n_words", "passages")

    def remove(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below `threshold`, preserving all columns."""
        scored = self._scored(docs.select(documents.row_struct(), documents.text()))
        return scored.filter(col("score") < threshold).select("row.*")

    def _scored(self, df: DataFrame) -> DataFrame:
        scanned = _scan(
            df.withColumn("fold", lit(_ALL_FOLDS)), {_ALL_FOLDS: self.lexicon}
        )
        scanned = scanned.withColumn("passages", self.law.passages(self.max_e_value))
        return scanned.withColumn(
            "score", self.calibration.chance(_log_sum_statistic(col("passages")))
        )


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a `ToxicityModel` from document-level labels.

    If either class has no examples, no markers are selected and all texts get the same score.

    Attributes:
        max_examples: maximum number of labelled documents to train on.
        max_markers: lexicon size limit; the most significant tokens are kept.
        prior_weight: Dirichlet prior pseudo-counts per token, split in proportion to class size.
        min_significance: minimum log-likelihood ratio of a marker against the null hypothesis that
            the token is neutral.
        min_log_odds: minimum log-odds of a marker. Excludes weaker associations, such as those
            caused by language or topic.
        max_e_value: significance threshold for a passage's E-value, the expected number of
            passages scoring at least as high in a clean text.
    """

    max_examples: int = 20_000
    max_markers: int = 100_000
    prior_weight: float = 1.0
    min_significance: float = 10.0
    min_log_odds: float = 2.5
    max_e_value: float = 0.5

    def fit(
        self, docs: DataFrame, labels: DataFrame, label: str = "toxic"
    ) -> ToxicityModel:
        sample = sample_labelled_docs(
            documents.select_id_and_text(docs), labels, label, self.max_examples
        )
        fold = pmod(xxhash64("row.text"), lit(_NUM_FOLDS)).cast("int")
        examples = materialize(sample.select("label", "row.text", fold.alias("fold")))
        lexicons = self._lexicons(examples)

        # Scan each example with an out-of-fold lexicon, so that it is scored like an unseen document.
        scanned = materialize(_scan(examples, lexicons))
        null_dist = _fit_null_distribution(scanned.filter("label = 0"))
        evidence = scanned.select(
            _log_sum_statistic(null_dist.passages(self.max_e_value)), "label"
        ).toArrow()
        calibration = _fit_calibration(
            *(column.to_numpy() for column in evidence.columns)
        )
        return ToxicityModel(
            lexicons[_ALL_FOLDS], null_dist, self.max_e_value, calibration
        )

    def _lexicons(self, examples: DataFrame) -> dict[int, Lexicon]:
        """Build one lexicon from all examples, plus an out-of-fold lexicon for each fold."""
        word_counts = materialize(_count_words_by_label(examples))
        tokens = word_counts.withColumn("token", explode(_tokens()))
        # One row per fold. Adding 1 avoids division by zero when a class is empty.
        totals = materialize(
            _sum_counts_by_fold(word_counts).selectExpr(
                "fold", "toxic + 1 AS all_toxic", "clean + 1 AS all_clean"
            )
        )
        markers = self._markers(
            _sum_counts_by_fold(tokens, "token").join(broadcast(totals), "fold")
        )

        # The background score is the log ratio of non-marker word frequency in toxic vs. clean text.
        is_all_folds = col("fold") == _ALL_FOLDS
        marker_words = tokens.join(
            broadcast_if_small(markers.filter(is_all_folds)), "token", "left_semi"
        )
        (background,) = (
            _sum_counts_by_fold(marker_words.drop("token").distinct())
            .join(broadcast(totals.filter(is_all_folds)), "fold")
            .selectExpr("ln((1 - toxic / all_toxic) / (1 - clean / all_clean))")
            .first()
        )
        marker_table = markers.toArrow()

        def build_lexicon(fold: int) -> Lexicon:
            fold_markers = marker_table.filter(pc.field("fold") == fold)
            return Lexicon(
                fold_markers["token"].combine_chunks(),
                fold_markers["log_odds"].to_numpy(),
                background,
            )

        return {fold: build_lexicon(fold) for fold in _HELD_OUT_FOLDS}

    def _markers(self, token_counts: DataFrame) -> DataFrame:
        """Return `fold`, `token` and `log_odds` for tokens strongly associated with toxic text."""
        toxic = col("toxic")
        clean = col("clean")
        prior = self.prior_weight
        toxic_rate = expr("all_toxic / (all_toxic + all_clean)")
        log_odds = log(
            (toxic / toxic_rate + prior) / (clean / (1 - toxic_rate) + prior)
        )
        significance = sum(
            when(
                count > 0, count * log(count / (expected_rate * (toxic + clean)))
            ).otherwise(0)
            for count, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
        )
        return materialize(
            token_counts.withColumns(
                {"significance": significance, "log_odds": log_odds}
            )
            .filter(col("significance") >= self.min_significance)
            .filter(col("log_odds") >= self.min_log_odds)
            .orderBy(desc("significance"), "token", "fold")
            .limit(self.max_markers * len(_HELD_OUT_FOLDS))
            .select("fold", "token", "log_odds")
        )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Return weighted toxic and clean counts per `word`, one for each of `_HELD_OUT_FOLDS`.

    Occurrences are deduplicated by context (the previous and next word), so duplicate documents,
    shared boilerplate and repetition count once and cannot turn harmless words into markers. Very
    long examples are down-weighted so that a single one cannot do so either. Weights are integers
    to keep their sums deterministic.
    """

    def extract_contexts(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = Words.split(batch["text"]).folded()
            hashes = words.hashes()
            rows = words.text_numbers()
            is_same_text = rows[1:] == rows[:-1]
            context_hashes = np.zeros(len(hashes), np.uint64)
            context_hashes[1:] += mix_hashes(hashes[:-1]) * is_same_text
            context_hashes[:-1] += hashes[1:] * is_same_text
            weights = np.ceil(
                _FULL_WEIGHT / np.maximum(words.lengths / _FULL_WEIGHT_WORDS, 1)
            )
            yield pa.record_batch(
                {
                    "label": batch["label"].take(rows),
                    "fold": batch["fold"].take(rows),
                    "word": words.vocabulary.take(words.codes),
                    "neighbours": context_hashes.astype(np.int32),
                    "weight": weights.astype(np.int32)[rows],
                }
            )

    schema = "label int, fold int, word string, neighbours int, weight int"
    contexts = (
        examples.mapInArrow(extract_contexts, schema)
        .groupBy("word", "neighbours", "label")
        .agg(
            expr("bit_or(shiftleft(1, fold)) AS folds"), F.max("weight").alias("weight")
        )
    )

    def sum_out_of_fold_weights(fold: int, label: int) -> Column:
        in_training_folds = (
            lit(True) if fold == _ALL_FOLDS else col("folds") != 1 << fold
        )
        return total(when(in_training_folds & (col("label") == label), col("weight")))

    return contexts.groupBy("word").agg(
        *(
            array(
                *(sum_out_of_fold_weights(fold, label) for fold in _HELD_OUT_FOLDS)
            ).alias(name)
            for label, name in enumerate(("clean", "toxic"))
        )
    )


def _tokens() -> Column:
    stems = (substring("word", 1, length) for length in _STEM_LENGTHS)
    return array_distinct(array(concat("word", lit(" ")), *stems))


def _sum_counts_by_fold(word_counts: DataFrame, *keys: str) -> DataFrame:
    """Sum the `toxic` and `clean` counts per key and held-out `fold`."""
    fold_counts = (
        struct(
            lit(fold).alias("fold"),
            *(
                (total(col(name)[i]) / _FULL_WEIGHT).alias(name)
                for name in ("toxic", "clean")
            ),
        )
        for i, fold in enumerate(_HELD_OUT_FOLDS)
    )
    aggregated = word_counts.groupBy(*keys).agg(array(*fold_counts).alias("counts"))
    return aggregated.select(*keys, inline("counts"))


def _scan(df: DataFrame, lexicons: Mapping[int, Lexicon]) -> DataFrame:
    """Replace each row's `text` with `n_words` and `segments`, using the lexicon for its `fold`."""

    def scan_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            for fold in batch["fold"].unique().to_pylist():
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                words = Words.split(fold_batch["text"]).folded()
                fold_batch = fold_batch.drop_columns("text").append_column(
                    "n_words", pa.array(words.lengths)
                )
                yield fold_batch.append_column(
                    "segments", lexicons[fold].segments(words)
                )

    segments = lit(None).cast("array<struct<start: long, end: long, log_odds: double>>")
    template_df = df.drop("text").withColumns(
        {"n_words": lit(0).cast("long"), "segments": segments}
    )
    return df.mapInArrow(scan_partition, template_df.schema)


def _fit_null_distribution(clean_examples: DataFrame) -> NullDistribution:
    """Fit an exponential tail to the upper half of the clean examples' segment scores.

    The fit uses quantiles so that a few mislabelled examples cannot flatten the tail. The decay
    rate is capped at 1, the rate for true log-odds.
    """
    scores = clean_examples.select(explode("segments.log_odds").alias("score"))
    n_segments, quartiles = scores.agg(
        F.count("*"), percentile("score", [0.5, 0.75])
    ).first()
    median, upper_quartile = quartiles or (0.0, 0.0)
    n_words = clean_examples.agg(total("n_words")).first()[0]
    decay = math.log(2) / max(upper_quartile - median, math.log(2))
    return NullDistribution(
        math.log((n_segments / 2 + 1) / (n_words + 1)) + decay * median, decay
    )


def _log_sum_statistic(passages: Column) -> Column:
    """Return the sum statistic of a text's passages on a log scale."""
    return log1p(aggregate(passages, lit(0.0), lambda acc, p: acc - p["log_e_value"]))


def _fit_calibration(evidence: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling (Platt, 1999), with the toxic rate of zero-evidence texts as the floor."""
    is_toxic = labels == 1
    is_false_negative = is_toxic & (evidence == 0)
    floor = is_false_negative.sum() / ((evidence == 0).sum() + 1)
    evidence = evidence[~is_false_negative]
    is_toxic = is_toxic[~is_false_negative]
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )

    features = np.stack([np.ones(len(evidence)), evidence])
    coefficients = np.zeros(2)
    for _ in range(200):
        probabilities = (1 + np.tanh(coefficients @ features / 2)) / 2
        hessian = features * probabilities * (1 - probabilities) @ features.T
        # Limit the size of the Newton step to avoid overshooting.
        step = np.linalg.pinv(hessian) @ features @ (targets - probabilities)
        coefficients += step / max(1.0, np.abs(step).max())
    return Calibration(
        float(floor), float(coefficients[0]), max(float(coefficients[1]), 0.0)
    )
