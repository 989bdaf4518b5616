"""Language identification from averaged embeddings of hashed subwords.

Each text is represented by the mean embedding of its words' byte n-grams, and a linear softmax
classifier predicts the language (Joulin et al., "Bag of Tricks for Efficient Text Classification",
2017). Both layers are trained by stochastic gradient descent on a bounded sample. Temperature
scaling on held-out examples then calibrates the scores, so they can be thresholded to reject texts.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

from tickloom.llm.batches import byte_view, expand_ranges, map_slices, text_or_empty

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 20
_NO_NGRAM_BUCKET = 2**_BUCKET_BITS
_CALIBRATION_STRIDE = 5
_PREDICTION_TYPE = "struct<lang: string, score: double, rejected: boolean>"
_PROFILE_TYPE = "struct<buckets: array<int>, shares: array<float>, n_grams: long>"


@dataclass(frozen=True)
class LanguageModel:
    """An embedding for each hash bucket seen in training, plus the softmax output layer.

    Averaging discards the number of n-grams behind a prediction, so logits are scaled by
    `sharpness * n_grams ** growth`.
    """

    languages: Sequence[str]
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0

    def probabilities(self, logits: np.ndarray, n_grams: np.ndarray) -> np.ndarray:
        return _softmax(logits * (self.sharpness * n_grams**self.growth)[:, None])


class _Example(NamedTuple):
    label: int
    rows: np.ndarray
    shares: np.ndarray
    n_grams: int


def train_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 4000,
    max_features: int = 4096,
    dimensions: int = 16,
    epochs: int = 4,
    learning_rate: float = 0.5,
    seed: int = 0,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on at most `max_examples` labelled texts, with an equal quota per language.

    Executors reduce each full sampled text to its `max_features` most frequent buckets, so the
    training task holds at most `8 * max_examples * max_features` bytes of features. Sampling is by
    text hash: duplicates count once, and ids and row order have no effect. Rows with no label or
    no letters are ignored; if no rows remain, the model has no languages.
    """
    sample = _sample_training_examples(
        docs, text_col, label_col, max_examples, max_features, seed
    )

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            model = _fit(
                pa.Table.from_batches(batch_list),
                dimensions,
                epochs,
                learning_rate,
                seed,
            )
            yield pa.record_batch({"fields": [pickle.dumps(vars(model))]})

    if model_rows := sample.mapInArrow(fit_partition, "fields binary").collect():
        return LanguageModel(**pickle.loads(model_rows[0].fields))
    return LanguageModel(
        [], np.zeros(0, int), np.zeros((0, dimensions)), np.zeros((dimensions, 0))
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    min_familiar: float = 0.2,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add or replace `output_col` with a `lang`, `score`, `rejected` struct for each full text.

    A text is rejected if its calibrated score is below `min_score`, or if the fraction of its
    subwords seen in training is below `min_familiar`, as with an unknown script. Null texts and
    texts without letters are rejected as `und` with score 0. A model with no languages also returns
    `und`, but does not reject texts that have letters. Ties go to the first language in sort order.
    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    """
    prediction = map_slices(
        text_or_empty(text_col),
        lambda: _Predictor(model, min_score, min_familiar),
        _PREDICTION_TYPE,
    )
    return docs.withColumn(output_col, prediction)


@dataclass
class _Predictor:
    model: LanguageModel
    min_score: float
    min_familiar: float

    @cached_property
    def _column_of(self) -> np.ndarray:
        """Bucket-to-column lookup for `_tallies`: 0 means no n-gram, 1 out of vocabulary."""
        columns = np.ones(_NO_NGRAM_BUCKET + 1, np.int32)
        columns[_NO_NGRAM_BUCKET] = 0
        columns[self.model.buckets] = np.arange(len(self.model.buckets)) + 2
        return columns

    @cached_property
    def _tallies(self) -> np.ndarray:
        """Each n-gram's contribution to the total count, in-vocabulary count and language logits.

        Both layers are linear, so the output layer can be applied before averaging.
        """
        weights = np.zeros((len(self.model.languages) + 2, len(self.model.buckets) + 2))
        weights[0, 1:] = weights[1, 2:] = 1
        weights[2:, 2:] = (self.model.embeddings @ self.model.output).T
        return weights

    def __call__(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = ~has_letter
        if self.model.languages and has_letter.any():
            sums = self._sums(texts.filter(has_letter))
            n_grams = np.maximum(sums[0], 1)
            probs = self.model.probabilities((sums[2:] / n_grams).T, n_grams)
            labels[has_letter] = np.array(self.model.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letter] = max_probs = probs.max(axis=1)
            rejected[has_letter] = (max_probs < self.min_score) | (
                sums[1] < self.min_familiar * n_grams
            )
        columns = [pa.array(labels, pa.string()), pa.array(scores), pa.array(rejected)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

    def _sums(self, texts: pa.Array) -> np.ndarray:
        tokenized = pc.ascii_split_whitespace(texts)
        words = tokenized.flatten().dictionary_encode()
        buckets, word_offsets = _hash_subwords(words.dictionary)
        columns = self._column_of[buckets].astype(np.intp)
        word_ids = words.indices.to_numpy().astype(np.intp)
        text_starts = tokenized.offsets.to_numpy()[:-1]
        position_sums = (weights[columns].sum(axis=0) for weights in self._tallies)
        word_sums = (np.add.reduceat(sums, word_offsets[:-1]) for sums in position_sums)
        return np.array(
            [np.add.reduceat(sums[word_ids], text_starts) for sums in word_sums]
        )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each word's letters. Return buckets by (n, position) and word offsets."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    data, offsets = byte_view(
        pc.binary_join_element_wise("<", letters.cast("string"), ">", "")
    )
    lengths = np.diff(offsets)
    bytes_left = np.repeat(
        np.where(lengths > len("<>"), offsets[1:], 0), lengths
    ) - np.arange(len(data))
    ngrams, buckets = data.astype(np.uint32), []
    for n in range(2, _MAX_NGRAM_LENGTH + 1):
        ngrams = (ngrams << 8) | np.roll(data, 1 - n)
        hashed = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
        buckets.append(np.where(bytes_left >= n, hashed, _NO_NGRAM_BUCKET))
    return np.array(buckets), offsets


def _build_profiles(texts: pa.Array, max_features: int) -> pa.Array:
    """Return each text's most frequent buckets, hashing each distinct word only once."""
    tokenized = pc.ascii_split_whitespace(texts)
    words = tokenized.flatten().dictionary_encode()
    buckets, offsets = _hash_subwords(words.dictionary)
    word_ids = words.indices.to_numpy()
    lengths = np.diff(offsets)
    profiles = []
    for start, stop in pairwise(tokenized.offsets.to_pylist()):
        unique_ids, counts = np.unique(word_ids[start:stop], return_counts=True)
        text_buckets = buckets[
            :, expand_ranges(offsets[unique_ids], lengths[unique_ids])
        ]
        profiles.append(
            _build_profile(
                text_buckets, np.repeat(counts, lengths[unique_ids]), max_features
            )
        )
    return pa.array(profiles)


def _build_profile(hashes: np.ndarray, weights: np.ndarray, max_features: int) -> dict:
    buckets, inverse = np.unique(
        hashes[hashes != _NO_NGRAM_BUCKET], return_inverse=True
    )
    counts = np.bincount(
        inverse, np.broadcast_to(weights, hashes.shape)[hashes != _NO_NGRAM_BUCKET]
    )
    top_indices = np.argsort(-counts, kind="stable")[:max_features]
    return {
        "buckets": buckets[top_indices].astype(np.int32),
        "shares": (counts[top_indices] / counts[top_indices].sum()).astype(np.float32),
        "n_grams": int(counts.sum()),
    }


def _sample_training_examples(
    docs: DataFrame,
    text_col: str,
    label_col: str,
    max_examples: int,
    max_features: int,
    seed: int,
) -> DataFrame:
    labelled = docs.select(
        col(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    ).filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    # Count distinct texts, not rows, so that a language with many duplicates is not undersampled.
    texts = labelled.groupBy("label").agg(approx_count_distinct("text").alias("n"))
    counts = texts.orderBy(desc("n"), "label").take(max_examples)
    sampling_rates = map_from_arrays(
        lit([label for label, _ in counts]).cast("array<string>"),
        lit([min(1.0, max_examples / len(counts) / n) for _, n in counts]).cast(
            "array<double>"
        ),
    )
    uniform_draw = pmod(xxhash64("text", lit(seed)), lit(2**53)) / 2**53
    build_profiles = partial(_build_profiles, max_features=max_features)
    return (
        labelled.withColumn(
            "draw", uniform_draw / try_element_at(sampling_rates, "label")
        )
        .filter(col("draw") < 1)
        .distinct()
        .withColumn(
            "profile", map_slices(col("text"), lambda: build_profiles, _PROFILE_TYPE)
        )
        .select("draw", "label", "profile.*")
        .orderBy("draw", "label")
        .limit(max_examples)
    )


def _fit(
    sample: pa.Table, dimensions: int, epochs: int, learning_rate: float, seed: int
) -> LanguageModel:
    labels = sample["label"].to_pylist()
    languages = sorted(set(labels))
    buckets = np.sort(pc.list_flatten(sample["buckets"]).unique().to_numpy())
    bucket_to_row = np.zeros(_NO_NGRAM_BUCKET, np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets))

    train_set = []
    calibration_set = []
    label_counts = dict.fromkeys(languages, 0)
    profiles = zip(sample["buckets"], sample["shares"], sample["n_grams"])
    for label, (text_buckets, freqs, n_grams) in zip(labels, profiles):
        label_counts[label] += 1
        rows = bucket_to_row[text_buckets.values.to_numpy()]
        example = _Example(
            languages.index(label), rows, freqs.values.to_numpy(), n_grams.as_py()
        )
        (
            train_set if label_counts[label] % _CALIBRATION_STRIDE else calibration_set
        ).append(example)

    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages,
        buckets,
        np.zeros((len(buckets), dimensions), np.float32),
        rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
            np.float32
        ),
    )
    order = np.concatenate([rng.permutation(len(train_set)) for _ in range(epochs)])
    for step, index in enumerate(order):
        _sgd_step(model, train_set[index], learning_rate * (1 - step / len(order)))
    return _calibrate_temperature(model, calibration_set) if calibration_set else model


def _sgd_step(model: LanguageModel, example: _Example, learning_rate: float) -> None:
    """Update the model in place with one gradient step on the example's cross-entropy loss."""
    embeddings = model.embeddings.take(example.rows, axis=0)
    mean = example.shares @ embeddings
    error = _softmax(mean @ model.output)
    error[example.label] -= 1
    # Normalize so that the update to the mean embedding does not depend on text length.
    step_sizes = example.shares * (learning_rate / (example.shares @ example.shares))
    model.embeddings[example.rows] = embeddings - np.outer(
        step_sizes, model.output @ error
    )
    model.output[:] -= np.outer(mean * (0.1 * learning_rate / (1 + mean @ mean)), error)


def _calibrate_temperature(
    model: LanguageModel, examples: Sequence[_Example]
) -> LanguageModel:
    """Return the model with the temperature that minimizes cross-entropy on held-out `examples`."""
    logits = np.array(
        [e.shares @ model.embeddings[e.rows] @ model.output for e in examples], float
    )
    n_grams = np.array([example.n_grams for example in examples], float)
    # Label smoothing keeps a perfectly classified sample from driving the temperature to zero.
    smoothing = 1 / (len(examples) + 2)
    targets = np.full(logits.shape, smoothing / len(model.languages))
    targets[np.arange(len(examples)), [example.label for example in examples]] += (
        1 - smoothing
    )

    def loss(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, n_grams) + 1e-300)
        ).sum()

    grid = product(np.geomspace(0.01, 10, 31), np.linspace(0, 0.5, 6))
    return min((replace(model, sharpness=s, growth=g) for s, g in grid), key=loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
