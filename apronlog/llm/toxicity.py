"""Toxicity scores from a factorization machine over hashed terms.

See Rendle, "Factorization Machines" (ICDM 2010). Each term has a linear weight and a small vector of
latent factors, and each pair of terms in a text adds the dot product of their vectors to its score. This
lets the model learn that an insult is toxic when it co-occurs with the name of a group and harmless elsewhere.

Terms are lowercased alphanumeric tokens and their stems, which let inflected forms share parameters.
Features are binary (term presence), so that a few insults are not diluted by a long text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from apronlog.llm.arrays import (
    change_mask,
    from_list_array,
    offsets_to_group_ids,
    group_sums,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from apronlog.llm.tasks import Columns, sample_labelled_documents, map_texts
from apronlog.llm.texts import Texts, Words

# Longer words are stemmed by truncating them to this many bytes.
STEM_BYTES = 6

# Non-ASCII bytes are part of a term; non-alphanumeric ASCII characters are delimiters.
_TERM_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. ``terms`` holds hashes in ascending order; ``weights`` and ``factors`` have a row per term."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(
        self, term_indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logit and the summed factor vector for each group of term indices.

        Pairwise interactions are computed in linear time as (square of the sum - sum of the squares) / 2.
        """
        factors = self.factors[term_indices]
        factor_sums = group_sums(factors, offsets)
        unary_scores = group_sums(
            self.weights[term_indices] - 0.5 * np.einsum("ij,ij->i", factors, factors),
            offsets,
        )
        return (
            self.bias + unary_scores + 0.5 * (factor_sums**2).sum(axis=1),
            factor_sums,
        )

    def probabilities(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _sigmoid(
            self.logits(*_look_up_term_indices(self.terms, hashes, offsets))[0]
        )


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    Training uses at most ``max_examples`` labelled documents and selects the ``max_terms`` most
    informative terms as features. The two regularisation penalties, given per epoch, zero the weights and
    factors of terms supported by only a few examples, whose noise would otherwise accumulate in long texts.
    Each step drops a ``dropout`` fraction of the terms, so that the model also learns to score an insult alone.
    """

    max_examples: int = 20_000
    max_terms: int = 1_024
    rank: int = 8
    epochs: int = 8
    min_steps: int = 400
    batch_size: int = 256
    learning_rate: float = 1.0
    factor_learning_rate: float = 0.15
    weight_penalty: float = 0.3
    factor_penalty: float = 4.0
    dropout: float = 0.2
    seed: int = 0


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: Training = Training(),
) -> FactorizationMachine:
    """Train on ``docs`` joined to ``labels`` on ``doc_id``, where label 1 is toxic and 0 is non-toxic.

    Null labels and ids are ignored. With no training examples, the model predicts non-toxic for every text.
    """
    examples = sample_labelled_documents(docs, labels, label_col, training.max_examples)
    terms = map_texts(_extract_term_columns, "text", "terms ARRAY<INT>")["terms"].alias(
        "terms"
    )
    sample = examples.select("draw", "label", terms).toArrow().sort_by("draw")
    return _fit(
        *from_list_array(sample["terms"]), sample["label"].to_numpy() > 0, training
    )


def toxicity_score(text: Column | str, model: FactorizationMachine) -> Column:
    """Return the probability that a whole text is toxic. Null and empty texts are scored on the bias alone."""
    return map_texts(partial(_score_batch, model=model), text, "score DOUBLE")["score"]


def _hash_distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 31-bit hashes of each text's distinct terms, and offsets that group them by text."""
    texts = Texts.of(pc.utf8_lower(column))
    words = Words.of(Texts(_TERM_BYTES[texts.data], texts.offsets))
    text_ids = offsets_to_group_ids(words.offsets)
    long_word_indices = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    stem_hashes = ~words.texts.hashes(
        words.starts[long_word_indices], words.starts[long_word_indices] + STEM_BYTES
    )
    keys = np.sort(
        np.append(text_ids, text_ids[long_word_indices]) << 32
        | (np.append(words.hashes(), stem_hashes) >> 33).view(np.int64)
    )
    keys = keys[change_mask(keys)]
    return keys.astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1) << 32)


def _extract_term_columns(column: pa.Array) -> Columns:
    return {"terms": to_list_array(*_hash_distinct_terms(column))}


def _score_batch(column: pa.Array, model: FactorizationMachine) -> Columns:
    return {"score": model.probabilities(*_hash_distinct_terms(column))}


def _look_up_term_indices(
    terms: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's index in ``terms`` and updated group offsets, dropping out-of-vocabulary hashes."""
    term_indices = pc.index_in(hashes, pa.array(terms))
    matched_positions = np.flatnonzero(
        term_indices.is_valid().to_numpy(zero_copy_only=False)
    )
    return term_indices.drop_null().to_numpy(), np.searchsorted(
        matched_positions, offsets
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _select_terms_by_chi2(
    hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray, max_terms: int
) -> np.ndarray:
    """Select the top ``max_terms`` terms by chi-squared against the label, among those seen at least three times."""
    terms, counts = np.unique(hashes, return_counts=True)
    terms = terms[counts >= 3]
    counts = counts[counts >= 3]
    toxic_hashes = np.sort(hashes[np.repeat(labels, np.diff(offsets))])
    residuals = (
        np.searchsorted(toxic_hashes, terms, "right")
        - np.searchsorted(toxic_hashes, terms)
        - counts * labels.mean()
    )
    chi2_scores = residuals**2 / (counts * (len(labels) + 1 - counts))
    return np.sort(terms[np.argsort(-chi2_scores, kind="stable")[:max_terms]])


def _fit(
    hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray, training: Training
) -> FactorizationMachine:
    """Minimise the logistic loss by proximal AdaGrad, with a lasso on weights and a group lasso on factors.

    Factors that reach zero stay there, so their penalty is warmed up to let real interactions be learned first.
    """
    if not len(labels):
        return FactorizationMachine(
            hashes, -3.0, np.zeros(0), np.zeros((0, training.rank))
        )
    rng = np.random.default_rng(training.seed)
    terms = _select_terms_by_chi2(hashes, offsets, labels, training.max_terms)
    all_term_indices, offsets = _look_up_term_indices(terms, hashes, offsets)
    lengths = np.diff(offsets)
    batch_size = min(training.batch_size, len(labels))
    log_odds = np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))
    model = FactorizationMachine(
        terms,
        log_odds,
        np.zeros(len(terms)),
        rng.normal(0, 0.03, (len(terms), training.rank)),
    )
    bias_grad_sq_sum = 1.0
    weight_grad_sq_sums = np.ones(len(terms))
    factor_grad_sq_sums = np.ones(len(terms))

    for progress in np.linspace(
        0, 1, max(training.min_steps, training.epochs * len(labels) // batch_size)
    ):
        batch = rng.choice(len(labels), batch_size, replace=False)
        positions = concat_ranges(offsets[batch], lengths[batch])
        active_indices = np.flatnonzero(rng.random(len(positions)) >= training.dropout)
        term_indices = all_term_indices[positions[active_indices]]
        batch_offsets = np.searchsorted(
            active_indices, lengths_to_offsets(lengths[batch])
        )
        logits, factor_sums = model.logits(term_indices, batch_offsets)
        errors = _sigmoid(logits) - labels[batch]
        example_ids = offsets_to_group_ids(batch_offsets)
        weight_grads = np.bincount(term_indices, errors[example_ids], len(terms))
        factor_grads = -model.factors * weight_grads[:, None]
        for factor_idx, example_grads in enumerate(factor_sums.T * errors):
            factor_grads[:, factor_idx] += np.bincount(
                term_indices, example_grads[example_ids], len(terms)
            )

        bias_grad_sq_sum += errors.sum() ** 2
        weight_grad_sq_sums += weight_grads**2
        factor_grad_sq_sums += (factor_grads**2).sum(axis=1) / max(training.rank, 1)
        weight_lrs = training.learning_rate / np.sqrt(weight_grad_sq_sums)
        factor_lrs = training.factor_learning_rate / np.sqrt(factor_grad_sq_sums)
        weights = (model.weights - weight_lrs * weight_grads)[:, None]
        factors = model.factors - factor_lrs[:, None] * factor_grads
        model = FactorizationMachine(
            terms,
            model.bias
            - training.learning_rate * errors.sum() / np.sqrt(bias_grad_sq_sum),
            _group_soft_threshold(
                weights, weight_lrs * training.weight_penalty * batch_size / len(labels)
            )[:, 0],
            _group_soft_threshold(
                factors,
                factor_lrs
                * training.factor_penalty
                * batch_size
                / len(labels)
                * min(2 * progress, 1),
            ),
        )
    return model


def _group_soft_threshold(vectors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Shrink each row's L2 norm by its threshold, clamping at zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return (
        vectors
        * (np.maximum(norms - thresholds, 0) / np.maximum(norms, 1e-300))[:, None]
    )
