"""Language identification with a classifier trained on the labelled subset of a corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlark.functions.columns import as_column, unique_column_name
from gridlark.llm.character_ngrams import CharacterNgrams
from gridlark.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from gridlark.llm.ragged import from_matrix
from gridlark.llm.tasks import (
    sliced_arrow_udf,
    map_batches,
    broadcast_resource,
    to_struct_array,
    slice_bounds,
    with_struct_fields,
)
from gridlark.operators.execution import collect_bounded
from gridlark.sources.outputs import read_output_table, write_table
from gridlark.sources.records import from_records
from gridlark.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_EXAMPLES = 8000

_SHARD_EXAMPLES = 1000
_CALIBRATION_FOLDS = 5
# Each example is augmented with excerpts of these lengths, so that the model also handles short texts.
_EXCERPT_CHARACTERS = (12, 25, 50, 200)
_MODEL_SCHEMA = (
    "languages array<string>, longest int, hash_bits int, idf array<float>, features array<bigint>,"
    " weights array<float>, temperature double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Multinomial logistic regression on TF-IDF character n-grams.

    ``features`` holds the indices of features with a nonzero weight after elastic net regularization.
    ``weights`` has one row per such feature and one column per entry in ``languages``.
    """

    languages: Sequence[str]
    ngrams: CharacterNgrams
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated score of each text for each language."""
        features, values = self.ngrams.tf_idf(texts, self.idf)
        dense_weights = np.zeros(self.ngrams.size, np.float32)
        logits = np.empty((len(texts), len(self.languages)))
        for language_index, weights in enumerate(self.weights.T):
            dense_weights[self.features] = weights
            logits[:, language_index] = np.add.reduceat(
                dense_weights[features.values] * values.values, values.offsets[:-1]
            )
        return logits

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its calibrated probability; null texts get ``und``."""
        is_scorable = texts.is_valid().to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        language_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if is_scorable.any():
            probabilities = softmax(
                self.logits(texts.filter(is_scorable)) / self.temperature
            )
            language_indices[is_scorable], scores[is_scorable] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(language_indices),
            score=scores,
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    passes: int = 2,
    ngrams: CharacterNgrams = CharacterNgrams(),
    learner: Ftrl = Ftrl(),
    seed: int = 42,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on the text and label columns, ignoring rows with no label or no letters.

    Document frequencies are computed over all remaining rows. The classifier is fitted on at most
    ``max_examples`` distinct texts, sampled by a seeded hash with an equal quota per language. Four
    fifths of them are split into shards that train in parallel and are averaged after each of the
    ``passes``; the last fifth is held out to calibrate the temperature. The model is independent
    of row order and cluster configuration. Without labelled rows, the model has no languages.
    More than ``MAX_LANGUAGES`` distinct labels raise an error.
    """
    labelled = docs.select(
        _text_with_letters_or_null(text_column), as_column(label_column).cast("string")
    )
    labelled = labelled.toDF("text", "label").dropna()
    label_counts = dict(
        collect_bounded(labelled.groupBy("label").count(), MAX_LANGUAGES, "languages")
    )
    idf = (
        np.log(
            (1 + sum(label_counts.values()))
            / (1 + _count_document_frequencies(labelled, ngrams)),
            dtype=np.float32,
        )
        + 1
    )
    model = LanguageModel(
        sorted(label_counts),
        ngrams,
        idf,
        np.empty(0, np.int64),
        np.empty((0, len(label_counts)), np.float32),
    )
    if not label_counts:
        return model
    with scratch_scope():
        examples = materialize(
            _sample_examples(
                labelled, label_counts, max(1, max_examples // len(label_counts)), seed
            )
        )
        is_holdout = F.col("place") % _CALIBRATION_FOLDS == 0
        model = _fit_weights(model, examples.where(~is_holdout), learner, passes, seed)
        return _calibrate(model, examples.where(is_holdout), seed)


def with_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, computed from the full text without a shuffle.

    A text that is null or has no letters gets ``und`` with a score of 0, as does every text if the
    model has no languages. Identical texts get identical results, and ties go to the first language.
    Existing columns with either name are replaced and all others pass through. Empty input gives empty output.
    """
    return with_struct_fields(docs, _predict_language(docs, model, text_column))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: all of the model's) with at least ``min_score``."""
    prediction_column = unique_column_name("prediction", docs)
    prediction = F.col(prediction_column)
    is_allowed = prediction.lang_pred.isin(
        list(model.languages if languages is None else languages)
    )
    scored = docs.withColumn(
        prediction_column, _predict_language(docs, model, text_column)
    )
    return scored.where(
        is_allowed & (prediction.score >= min_score) & (prediction.score > 0)
    ).drop(prediction_column)


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Write the model to ``folder`` as the single-row Parquet table ``language_model``."""
    arrays = (model.idf, model.features, model.weights.ravel())
    record = (
        model.languages,
        model.ngrams.longest,
        model.ngrams.hash_bits,
        *arrays,
        model.temperature,
    )
    write_table(from_records(spark, [record], _MODEL_SCHEMA), folder, "language_model")


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model written by :func:`save_language_model`."""
    row = read_output_table(spark, folder, "language_model").first()
    idf = np.array(row.idf, np.float32)
    features = np.array(row.features, np.int64)
    weights = np.array(row.weights, np.float32).reshape(
        len(features), len(row.languages)
    )
    ngrams = CharacterNgrams(row.longest, row.hash_bits)
    return LanguageModel(row.languages, ngrams, idf, features, weights, row.temperature)


def _text_with_letters_or_null(text_column: str) -> Column:
    text = as_column(text_column)
    return F.when(text.rlike(r"\p{L}"), F.make_valid_utf8(text))


def _predict_language(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    get_model = broadcast_resource(docs.sparkSession, lambda: model)
    predict_udf = sliced_arrow_udf(
        lambda texts: get_model().predict(texts), "lang_pred string, score double"
    )
    return predict_udf(_text_with_letters_or_null(text_column))


def _count_document_frequencies(
    labelled: DataFrame, ngrams: CharacterNgrams
) -> np.ndarray:
    """Count the texts that contain each feature. Each task pre-aggregates to one count per feature."""
    get_ngrams = broadcast_resource(labelled.sparkSession, lambda: ngrams)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(ngrams.size, np.int64)
        for texts in (batch["text"] for batch in batches):
            for start, end in slice_bounds(texts):
                totals += np.bincount(
                    get_ngrams().count(texts[start:end])[0].values,
                    minlength=ngrams.size,
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts = map_batches(
        labelled.select("text"), count_partition, "feature bigint, texts bigint"
    )
    features, doc_counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("feature").sum("texts").toArrow().columns
    )
    return np.bincount(features, doc_counts, ngrams.size)


def _sample_examples(
    labelled: DataFrame, label_counts: dict[str, int], quota: int, seed: int
) -> DataFrame:
    """Sample up to ``quota`` distinct texts per label, numbered by ``place``. Rows are prefiltered before the shuffle."""
    fractions = F.create_map(
        *(
            F.lit(entry)
            for label, count in label_counts.items()
            for entry in (label, 2 * quota / count)
        )
    )
    hashed = labelled.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1)
    )
    candidates = hashed.where(
        F.col("draw") / 2.0**63 <= fractions[F.col("label")]
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return candidates.withColumn("place", rank).where(F.col("place") <= quota)


def _augment_with_excerpts(
    rows: pa.Table | pa.RecordBatch, languages: Sequence[str], seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the texts plus random excerpts of each, along with their language indices."""
    texts, labels = [], []
    for row in rows.to_pylist():
        text, rng = row["text"], np.random.default_rng([seed, row["draw"]])
        starts = {
            length: rng.integers(len(text) - length)
            for length in _EXCERPT_CHARACTERS
            if length < len(text)
        }
        texts += [
            text,
            *(text[start : start + length] for length, start in starts.items()),
        ]
        labels += [languages.index(row["label"])] * (1 + len(starts))
    return pa.array(texts, pa.large_string()), np.array(labels, np.int64)


def _fit_weights(
    model: LanguageModel, examples: DataFrame, learner: Ftrl, passes: int, seed: int
) -> LanguageModel:
    """Fit by iterative parameter mixing: each epoch, train every shard from the shared state and average the results."""
    num_shards = math.ceil(examples.count() / _SHARD_EXAMPLES)
    sharded = examples.withColumn("shard", F.col("draw") % num_shards).repartitionById(
        num_shards, F.col("shard").cast("int")
    )
    features = model.features
    state = np.empty((0, 2, len(model.languages)), np.float32)
    for epoch in range(passes):
        updates = _train_epoch(sharded, model, learner, features, state, seed + epoch)
        updated_features = updates["feature"].to_numpy()
        deltas = (
            updates["change"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, *state.shape[1:])
        )
        previous_features = features
        previous_state = state
        features = np.union1d(previous_features, updated_features)
        state = np.zeros((len(features), *state.shape[1:]), np.float32)
        state[np.searchsorted(features, previous_features)] = previous_state
        state[np.searchsorted(features, updated_features)] += deltas / num_shards
    weights = learner.weights(state)
    return replace(
        model,
        features=features[weights.any(axis=1)],
        weights=weights[weights.any(axis=1)],
    )


def _train_epoch(
    shards: DataFrame,
    model: LanguageModel,
    learner: Ftrl,
    features: np.ndarray,
    state: np.ndarray,
    seed: int,
) -> pa.Table:
    """Train one epoch and return each feature's state delta, summed over the shards (one per partition)."""
    get_training_state = broadcast_resource(
        shards.sparkSession, lambda: (model, features, state)
    )

    def iter_examples(rows: pa.Table, model: LanguageModel) -> Iterator[Example]:
        sorted_rows = rows.sort_by([("draw", "ascending"), ("label", "ascending")])
        texts, labels = _augment_with_excerpts(sorted_rows, model.languages, seed)
        order = np.random.default_rng(seed).permutation(len(labels))
        texts, labels = texts.take(order), labels[order]
        for start, end in slice_bounds(texts):
            feature_indices, values = model.ngrams.tf_idf(texts[start:end], model.idf)
            yield from zip(feature_indices.rows(), values.rows(), labels[start:end])

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        model, features, state = get_training_state()
        local_state = np.zeros((model.ngrams.size, *state.shape[1:]), np.float32)
        local_state[features] = state
        learner.learn(local_state, iter_examples(pa.Table.from_batches(batches), model))
        local_state[features] -= state
        updated_features = np.flatnonzero(local_state.any(axis=(1, 2)))
        yield pa.record_batch(
            {
                "feature": updated_features,
                "change": from_matrix(
                    local_state.reshape(len(local_state), -1)[updated_features]
                ).to_lists(),
            }
        )

    zeros = F.array_repeat(F.lit(0).cast("float"), 2 * len(model.languages))
    sorted_deltas = F.sort_array(F.collect_list("change"))
    total_delta = F.aggregate(
        sorted_deltas,
        zeros,
        lambda acc, delta: F.zip_with(acc, delta, lambda a, b: a + b),
    )
    updates = map_batches(
        shards, train_partition, "feature bigint, change array<float>"
    )
    return updates.groupBy("feature").agg(total_delta.alias("change")).toArrow()


def _calibrate(model: LanguageModel, examples: DataFrame, seed: int) -> LanguageModel:
    get_model = broadcast_resource(examples.sparkSession, lambda: model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                texts, labels = _augment_with_excerpts(
                    batch[start:end], get_model().languages, seed
                )
                yield pa.record_batch(
                    {
                        "logits": from_matrix(get_model().logits(texts)).to_lists(),
                        "label": labels,
                    }
                )

    scored = sorted(
        map_batches(
            examples, score_partition, "logits array<double>, label bigint"
        ).collect()
    )
    logits = np.array([row.logits for row in scored])
    labels = np.array([row.label for row in scored])
    return replace(model, temperature=fit_temperature(logits, labels))
