"""Language identification using averaged hashed-subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification", 2017. It is
trained by stochastic gradient descent (SGD) on a bounded sample and applied to each text in full.
"""

import pickle
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import compress, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import prepare_workers
from shoptrail.llm.expressions import to_valid_utf8
from shoptrail.llm.frames import pack_passthrough, unpack_passthrough

UNDETERMINED = "und"

_BUCKET_BITS = 16
_MAX_SUBWORD_LENGTH = 4
# 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
# Every Nth example of each language is held out from training and used for calibration.
_CALIBRATE_ON_ONE_IN = 5


class Subwords(NamedTuple):
    """Sparse features of a text: its distinct hash buckets and the subword count in each."""

    buckets: np.ndarray
    counts: np.ndarray


@cache
def _letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def hash_subwords(text: str) -> Subwords:
    """Hash all character 2- to 4-grams, after lowercasing and collapsing non-letters to one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = _letter_mask().take(codes)
    codes = np.where(is_letter, codes, 0x20).compress(
        is_letter | np.append(True, is_letter[:-1])
    )
    hashes, buckets = codes * _MULTIPLIER, []
    for offset in range(1, _MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[offset:]) * _MULTIPLIER
        buckets.append(hashes >> (32 - _BUCKET_BITS))
    buckets, counts = np.unique(np.concatenate(buckets), return_counts=True)
    return Subwords(buckets.astype(np.uint16), counts.astype(np.float32))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. It takes 4 MB at 16 dimensions, regardless of corpus size.

    Logits are scaled by ``sharpness`` (the inverse temperature) for a long text, and by half that
    for a text of ``half_evidence`` subwords, since a short text's mean embedding is less reliable.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0

    def average(self, features: Subwords) -> np.ndarray:
        buckets, counts = features
        return counts @ self.embeddings.take(buckets, axis=0) / counts.sum()

    def chances(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * n_subwords / (n_subwords + self.half_evidence))
        )

    def predict(self, text: str) -> tuple[str, float]:
        features = hash_subwords(text)
        if not len(features.buckets) or not self.languages:
            return UNDETERMINED, 0.0
        logits = (self.average(features) @ self.weights).astype(np.float64)
        probabilities = self.chances(logits, float(features.counts.sum()))
        return self.languages[probabilities.argmax()], float(probabilities.max())


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 4000,
    dimensions: int = 16,
    epochs: int = 5,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``max_examples`` distinct, untruncated texts.

    Texts are sampled by hash, roughly balanced across languages. Training runs in a single task,
    which holds at most 2^16 counts per text. Rows with no label or no letters are ignored; if
    no rows remain, the model has no languages.
    """

    def train(labels: list[str], examples: list[Subwords]) -> LanguageModel:
        return _fit_and_calibrate(
            labels, examples, dimensions, epochs, learning_rate, seed
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        features_by_key = {
            (row["draw"], row["lang"]): hash_subwords(row["text"]) for row in rows
        }
        valid_keys = sorted(
            key for key, features in features_by_key.items() if len(features.buckets)
        )
        labels = [language for _, language in valid_keys]
        examples = [features_by_key[key] for key in valid_keys]
        yield pa.record_batch({"model": [pickle.dumps(train(labels, examples))]})

    prepare_workers(labelled_df.sparkSession)
    model_rows = (
        _sample(labelled_df, max_examples, seed)
        .mapInArrow(fit_partition, "model binary")
        .collect()
    )
    # Spark doesn't call the function when the sample is empty.
    return pickle.loads(model_rows[0].model) if model_rows else train([], [])


def _fit_and_calibrate(
    labels: list[str],
    examples: list[Subwords],
    dimensions: int,
    epochs: int,
    learning_rate: float,
    seed: int,
) -> LanguageModel:
    languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
    rng = np.random.default_rng(seed)
    # Initialize embeddings to zero so that subwords unseen in training favour no language.
    model = LanguageModel(
        tuple(languages),
        np.zeros((2**_BUCKET_BITS, dimensions), np.float32),
        rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
            np.float32
        ),
    )
    is_holdout = np.zeros(len(class_ids), bool)
    for class_id in range(len(languages)):
        example_indices = np.flatnonzero(class_ids == class_id)
        is_holdout[
            example_indices[_CALIBRATE_ON_ONE_IN - 1 :: _CALIBRATE_ON_ONE_IN]
        ] = True

    train_order = np.concatenate(
        [rng.permutation(np.flatnonzero(~is_holdout)) for _ in range(epochs)]
    )
    for step, index in enumerate(train_order):
        decayed_rate = learning_rate * (1 - step / len(train_order))
        _descend(model, examples[index], class_ids[index], decayed_rate)
    return _calibrate(
        model, list(compress(examples, is_holdout)), class_ids[is_holdout]
    )


def _sample(labelled_df: DataFrame, max_examples: int, seed: int) -> DataFrame:
    """Return a stratified sample of ``lang``, ``text`` and the sort key ``draw``, in one partition."""
    valid_df = labelled_df.select(F.col("lang").cast("string"), "text").dropna()
    lang_counts = (
        valid_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_examples)
    )
    languages = F.lit([language for language, _ in lang_counts]).cast("array<string>")
    fractions = F.lit(
        [max_examples / len(lang_counts) / count for _, count in lang_counts]
    ).cast("array<double>")
    uniform = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(2**53)) / 2**53
    sample_df = valid_df.withColumn(
        "draw", uniform / F.map_from_arrays(languages, fractions)[valid_df.lang]
    )
    # Oversample by a factor of two so that the limit, not the filter, determines the sample size.
    sample_df = (
        sample_df.filter(F.col("draw") < 2)
        .distinct()
        .orderBy("draw", "lang")
        .limit(max_examples)
    )
    return sample_df.withColumn("text", to_valid_utf8("text")).coalesce(1)


def _descend(
    model: LanguageModel, features: Subwords, class_id: int, learning_rate: float
) -> None:
    """Take one SGD step on an example's cross-entropy, weighting long and short texts equally."""
    buckets, counts = features
    embedding = model.average(features)
    error = _softmax(embedding @ model.weights)
    error[class_id] -= 1
    step_sizes = counts * (learning_rate * counts.sum() / (counts @ counts))
    model.embeddings[buckets] -= np.outer(step_sizes, model.weights @ error)
    model.weights[:] -= (
        learning_rate / (1 + embedding @ embedding) * np.outer(embedding, error)
    )


def _calibrate(
    model: LanguageModel, holdout: list[Subwords], class_ids: np.ndarray
) -> LanguageModel:
    """Return the model with the temperature that minimizes cross-entropy on the holdout set.

    As in Platt scaling, label smoothing prevents overconfidence when the holdout set has no errors.
    """
    if not holdout:
        return model
    logits = (
        np.array([model.average(features) for features in holdout], np.float64)
        @ model.weights
    )
    n_subwords = np.array([[counts.sum()] for _, counts in holdout], np.float64)
    smoothing = 1 / (len(holdout) + 2)
    targets = (1 - smoothing) * np.eye(len(model.languages))[
        class_ids
    ] + smoothing / len(model.languages)

    def loss(candidate: LanguageModel) -> float:
        return -(targets * np.log(candidate.chances(logits, n_subwords) + 1e-300)).sum()

    grid = product(np.geomspace(1 / 16, 16, 33), np.geomspace(8, 512, 7))
    candidates = (
        replace(model, sharpness=scale, half_evidence=midpoint)
        for scale, midpoint in grid
    )
    return min(candidates, key=loss)


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected`` to the documents.

    Predictions use only the text. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties are broken alphabetically. A document is
    rejected if it scores below ``min_score``, as mixed-language texts and unknown scripts tend to.
    """
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"language": pa.string(), "score": pa.float64()})
        return pa.array(
            map(broadcast_model.value.predict, texts.to_pylist()), result_type
        )

    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it for a filter on its result.
    prediction = predict.asNondeterministic()(to_valid_utf8("text"))
    return unpack_passthrough(
        pack_passthrough(documents, "text").withColumn("found", prediction),
        documents,
        lang_pred=F.col("found.language"),
        score=F.col("found.score"),
        rejected=F.col("found.score") < min_score,
    )
