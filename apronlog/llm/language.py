"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are lowercased, and their hashed n-grams are TF-IDF weighted and L2-normalized. The model is
trained with FTRL-Proximal and an elastic-net penalty (McMahan et al., "Ad Click Prediction: a View
from the Trenches", KDD 2013). Probabilities are then calibrated by temperature scaling on a held-out
set (Guo et al., "On Calibration of Modern Neural Networks", ICML 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, regexp_like, when

from apronlog.llm.arrays import (
    change_mask,
    from_list_array,
    group_sums,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from apronlog.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    iter_slices,
    deterministic_uniform,
)
from apronlog.llm.texts import Texts

UNDETERMINED = "und"

# A text's index within its slice and an n-gram's hash slot are packed into one 32-bit key.
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
MAX_LANGUAGES = 1_000

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NO_NGRAM = np.uint32(2**32 - 1)
_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` has one column per language and one row per entry in ``slots``. Slots whose weights are
    all zero are omitted.
    """

    languages: Sequence[str]
    longest_ngram: int
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    Document frequencies are computed over all examples. Training samples at most ``max_examples``,
    with an equal quota per language, and holds out ``calibration_share`` of them for temperature scaling.
    """

    max_examples: int = 8_000
    calibration_share: float = 0.15
    longest_ngram: int = 3
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 32
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 0


def fit_language_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with a null language or no letters."""
    valid_examples = examples.filter(
        col("lang").isNotNull() & _has_letter("text")
    ).select("text", "lang")
    lang_counts = dict(
        valid_examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    languages = sorted(lang_counts)
    idf = _compute_idf(valid_examples, sum(lang_counts.values()), config.longest_ngram)
    if not languages:
        return LanguageModel(
            [], config.longest_ngram, idf, np.zeros(0, int), np.zeros((0, 0))
        )

    sample = _balanced_sample(valid_examples, lang_counts, config)
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    (slots, offsets), (counts, _) = from_list_array(sample["slots"]), from_list_array(
        sample["counts"]
    )
    seen = np.bincount(slots, minlength=SLOTS) > 0
    vectors = _Vectors(
        (np.cumsum(seen, dtype=np.int32) - 1)[slots],
        _tf_idf(slots, counts, offsets, idf),
        offsets,
    )

    is_holdout = np.arange(len(labels)) >= len(labels) * (1 - config.calibration_share)
    is_holdout[np.unique(labels, return_index=True)[1]] = False
    weights = _fit_ftrl(
        vectors,
        labels,
        np.flatnonzero(~is_holdout),
        (seen.sum(), len(languages)),
        config,
    )
    temperature = _fit_temperature(
        vectors.take(np.flatnonzero(is_holdout)).times(weights), labels[is_holdout]
    )
    nonzero = weights.any(axis=1)
    return LanguageModel(
        languages,
        config.longest_ngram,
        idf,
        np.flatnonzero(seen)[nonzero],
        weights[nonzero],
        temperature,
    )


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the whole text's most likely language, ``lang_pred``, and its probability, ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model had no
    training examples. Ties are broken by language name, ascending.
    """
    valid_text = when(_has_letter(text), col(text) if isinstance(text, str) else text)
    return map_texts(
        partial(_predict, model=model),
        valid_text,
        "lang_pred STRING, score DOUBLE",
        _SLICE_BYTES,
    )


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))


@dataclass(frozen=True)
class _Vectors:
    """Sparse feature vectors in CSR layout. ``rows`` maps each value to its row in the weight matrix."""

    rows: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "_Vectors":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        positions = concat_ranges(self.offsets[indices], lengths)
        return _Vectors(
            self.rows[positions], self.values[positions], lengths_to_offsets(lengths)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return group_sums(weights[self.rows] * self.values[:, None], self.offsets)


def _count_ngrams(
    column: pa.Array, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram hash slots, their counts, and the offsets that group them by text."""
    lowered = pc.utf8_lower(column.fill_null(""))
    code_points = np.frombuffer(
        Texts.of(lowered).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    start_keys = np.arange(len(column) + 1, dtype=np.uint32) << SLOT_BITS
    key_prefixes = np.repeat(start_keys[:-1], pc.utf8_length(lowered).to_numpy())
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for shift in range(longest):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        same_text = key_prefixes[: len(hashes)] == key_prefixes[shift:]
        keys.append(
            np.where(
                same_text, key_prefixes[shift:] | hashes >> 32 - SLOT_BITS, _NO_NGRAM
            )
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[: np.searchsorted(keys, _NO_NGRAM)]
    runs = run_offsets(change_mask(keys))
    keys = keys[runs[:-1]]
    return (
        (keys & SLOTS - 1).view(np.int32),
        np.diff(runs).astype(np.int32),
        np.searchsorted(keys, start_keys),
    )


def _tf_idf(
    slots: np.ndarray, counts: np.ndarray, offsets: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Compute L2-normalized TF-IDF values with square-root term frequencies.

    Log scaling would give a short quotation too much weight relative to the long text around it.
    """
    values = np.sqrt(counts, dtype=np.float32) * idf[slots]
    return values / np.repeat(np.sqrt(group_sums(values**2, offsets)), np.diff(offsets))


def _compute_idf(examples: DataFrame, n_examples: int, longest: int) -> np.ndarray:
    """Compute each slot's smoothed IDF. Tasks pre-aggregate counts, and the driver collects at most ``SLOTS`` rows."""
    partial_counts = map_partitions(
        examples.select("text"),
        partial(_count_document_frequencies, longest=longest),
        "slot INT, texts BIGINT",
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.zeros(SLOTS)
    frequencies[totals["slot"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + n_examples) / (1 + frequencies))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[Columns]:
    frequencies = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for rows in iter_slices(batch["text"], _SLICE_BYTES):
            np.add.at(frequencies, _count_ngrams(batch["text"][rows], longest)[0], 1)
    yield {"slot": np.flatnonzero(frequencies), "texts": frequencies[frequencies > 0]}


def _balanced_sample(
    examples: DataFrame, lang_counts: dict[str, int], config: TrainingConfig
) -> pa.Table:
    """Return n-gram counts for a deduplicated, shuffled sample stratified by language.

    Languages below their quota are not downsampled.
    """
    quota = config.max_examples / len(lang_counts)
    rates = create_map(
        *(
            lit(item)
            for lang, count in lang_counts.items()
            for item in (lang, min(quota / count, 1.0))
        )
    )
    sampled = examples.withColumn(
        "draw", deterministic_uniform(lit(config.seed), "text") / rates[col("lang")]
    ).filter("draw < 1")
    schema = "slots ARRAY<INT>, counts ARRAY<INT>"
    ngrams = map_texts(
        partial(_extract_ngram_columns, longest=config.longest_ngram),
        "text",
        schema,
        _SLICE_BYTES,
    )
    features = (
        sampled.distinct()
        .select("draw", "lang", ngrams.alias("ngrams"))
        .select("draw", "lang", "ngrams.*")
    )
    return features.toArrow().sort_by([("draw", "ascending"), ("lang", "ascending")])[
        : config.max_examples
    ]


def _extract_ngram_columns(column: pa.Array, longest: int) -> Columns:
    slots, counts, offsets = _count_ngrams(column, longest)
    return {
        "slots": to_list_array(slots, offsets),
        "counts": to_list_array(counts, offsets),
    }


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits.astype(float) - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_ftrl(
    vectors: _Vectors,
    labels: np.ndarray,
    train_indices: np.ndarray,
    shape: tuple[int, int],
    config: TrainingConfig,
) -> np.ndarray:
    """Fit weights on ``train_indices`` with FTRL-Proximal. Each step updates only the features in its mini-batch."""
    linear_terms = np.zeros(shape, np.float32)
    grad_sq_sums = np.zeros(shape, np.float32)

    def compute_weights(rows: np.ndarray | slice) -> np.ndarray:
        thresholded = np.sign(linear_terms[rows]) * np.maximum(
            np.abs(linear_terms[rows]) - config.l1, 0
        )
        return -thresholded / (
            (config.beta + np.sqrt(grad_sq_sums[rows])) / config.alpha + config.l2
        )

    rng = np.random.default_rng(config.seed)
    batch_size = min(config.batch_size, len(train_indices))
    for _ in range(
        batch_size
        and max(config.min_steps, config.epochs * len(train_indices) // batch_size)
    ):
        batch_indices = rng.choice(train_indices, batch_size, replace=False)
        batch = vectors.take(batch_indices)
        rows, local_rows = np.unique(batch.rows, return_inverse=True)
        weights = compute_weights(rows)
        errors = _softmax(
            _Vectors(local_rows, batch.values, batch.offsets).times(weights)
        )
        errors[np.arange(batch_size), labels[batch_indices]] -= 1
        grad_terms = np.repeat(errors.T, np.diff(batch.offsets), axis=1) * batch.values
        gradient = np.column_stack(
            [
                np.bincount(local_rows, class_terms, len(rows))
                for class_terms in grad_terms
            ]
        )
        old_sq_sums = grad_sq_sums[rows]
        new_sq_sums = grad_sq_sums[rows] + gradient**2
        linear_terms[rows] += (
            gradient
            - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / config.alpha * weights
        )
        grad_sq_sums[rows] = new_sq_sums
    return compute_weights(slice(None))


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss. Label smoothing keeps perfect predictions from driving it to 0."""
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]
    candidates = np.geomspace(0.05, 20, 241)
    losses = [
        -(targets * np.log(_softmax(logits / candidate) + 1e-300)).sum()
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _predict(column: pa.Array, model: LanguageModel) -> Columns:
    if not model.languages:
        return {
            "lang_pred": [UNDETERMINED] * len(column),
            "score": np.zeros(len(column)),
        }
    slots, counts, offsets = _count_ngrams(column, model.longest_ngram)
    slot_to_row = np.full(SLOTS, -1, np.int32)
    slot_to_row[model.slots] = np.arange(len(model.slots))
    known_indices = np.flatnonzero(slot_to_row[slots] >= 0)
    values = _tf_idf(slots, counts, offsets, model.idf)
    vectors = _Vectors(
        slot_to_row[slots[known_indices]],
        values[known_indices],
        np.searchsorted(known_indices, offsets),
    )
    probabilities = _softmax(vectors.times(model.weights) / model.temperature)
    is_valid = column.is_valid().to_numpy(zero_copy_only=False)
    predictions = np.where(is_valid, probabilities.argmax(axis=1), len(model.languages))
    names = pa.array([*model.languages, UNDETERMINED])
    return {
        "lang_pred": names.take(predictions),
        "score": probabilities.max(axis=1) * is_valid,
    }
