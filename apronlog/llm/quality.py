"""Quality filtering with a conditional random field (CRF) that labels each line as content or boilerplate.

A document is kept if it passes the base length and repetition rules and enough of its characters
are in content lines. Each document is evaluated independently, so no shuffle is needed and
documents are not penalised for having duplicates.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from apronlog.llm.arrays import (
    GOLDEN_RATIO_64,
    from_list_array,
    offsets_to_group_ids,
    group_sums,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from apronlog.llm.chain_crf import ChainCrf
from apronlog.llm.tasks import Columns, sample_labelled_documents, map_texts
from apronlog.llm.texts import Texts, Words, shingle_hashes

WINDOW_WORDS = 5
TRAINING_CHAIN_LINES = 32

# Phrases that identify a short line as a legal or navigational notice.
NOTICE_PATTERN = (
    r"(?i)all rights reserved|copyright|©|licensed under|released under|terms of (use|service)|privacy policy"
    r"|cookie policy|uses cookies|enable javascript|click here|skip to (main )?content"
)
MAX_NOTICE_WORDS = 20

# Line features and their weights before training. Positive weights favour content.
PRIOR_WEIGHTS = {
    "bias": 1.5,
    "log_words": 0.5,
    "long_words": -1.0,
    "symbols_per_word": -10.0,
    "exclamations_per_word": -4.0,
    "upper_share": -3.0,
    "digit_share": -2.0,
    "stutter_share": -8.0,
    "repeat_share": -2.0,
    "ends_sentence": 0.5,
    "is_first": 0.0,
    "is_last": 0.0,
    "is_duplicate": -5.0,
    "is_notice": -7.0,
}
PRIOR_MODEL = ChainCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.0, -1.0], [-1.0, 0.0]])
)

_BYTE_CLASSES = {
    "other": b"",
    "space": b" \t\n\v\f\r",
    "continuation": bytes(range(0x80, 0xC0)),
    "symbol": b"#*$%&|<>",
    "exclamation": b"!",
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
}
_CLASS_OF_BYTE = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members)] = _number

_VERDICT_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, content_share DOUBLE, boilerplate_lines ARRAY<INT>"""


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 4_000,
) -> ChainCrf:
    """Train the line classifier on at most ``max_examples`` documents that ``labels`` marks good (1) or bad (0).

    A line is labelled as content if its document is good and it is neither a notice nor a duplicate.
    Examples are concatenated in random order so the model sees transitions between content and
    boilerplate in both directions. Return ``PRIOR_MODEL`` if there are too few lines for one chain.
    """
    examples_df = sample_labelled_documents(docs, labels, label_col, max_examples)
    features_col = map_texts(_extract_feature_columns, "text", "features ARRAY<FLOAT>")[
        "features"
    ].alias("features")
    sample = examples_df.select("draw", "label", features_col).toArrow().sort_by("draw")
    values, offsets = from_list_array(sample["features"])
    features = values.reshape(-1, len(PRIOR_WEIGHTS))
    features_by_name = dict(zip(PRIOR_WEIGHTS, features.T))
    in_good_document = np.repeat(
        sample["label"].to_numpy() > 0, np.diff(offsets) // len(PRIOR_WEIGHTS)
    )
    is_content = (
        in_good_document
        & (features_by_name["is_notice"] == 0)
        & (features_by_name["is_duplicate"] == 0)
    )
    chains = np.arange(
        len(is_content) - len(is_content) % TRAINING_CHAIN_LINES
    ).reshape(-1, TRAINING_CHAIN_LINES)
    return PRIOR_MODEL.fitted(
        features[chains].astype(float), is_content[chains].astype(int)
    )


def assess_quality(
    text: Column | str,
    model: ChainCrf = PRIOR_MODEL,
    rules: QualityRules = QualityRules(),
) -> Column:
    """Return a struct column with the ``kept`` flag and quality metrics for each text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words inside five-word windows that occur more than once.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``boilerplate_lines``: zero-based indices of the lines that Viterbi decoding labels as boilerplate.
    - ``content_share``: the fraction of ``word_chars`` in content lines.

    Null or blank text gets zero for every metric and fails the base rules.
    """
    return map_texts(
        partial(_assess_batch, model=model, rules=rules), text, _VERDICT_SCHEMA
    )


def filter_by_quality(
    docs: DataFrame, model: ChainCrf = PRIOR_MODEL, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the quality checks, unchanged. Each row is evaluated on its own ``text`` only."""
    return docs.filter(assess_quality("text", model, rules)["kept"])


class _Lines:
    """The non-blank lines in a batch of texts. ``offsets`` groups them by text."""

    def __init__(self, column: pa.Array):
        self.texts = texts = Texts.of(column)
        self.words = words = Words.of(texts)
        bounds = np.union1d(np.flatnonzero(texts.data == ord("\n")) + 1, texts.offsets)
        first_words = np.searchsorted(words.starts, bounds)
        nonblank = np.flatnonzero(np.diff(first_words))
        self.starts = bounds[nonblank]
        self.ends = bounds[nonblank + 1] - (
            texts.data[bounds[nonblank + 1] - 1] == ord("\n")
        )
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.text_of = offsets_to_group_ids(self.offsets)
        self.numbers = nonblank - np.searchsorted(bounds, texts.offsets)[self.text_of]
        self.word_offsets = np.append(first_words[nonblank], len(words))
        self.n_words = np.diff(self.word_offsets)

        bin_ids = (
            offsets_to_group_ids(bounds) * len(_BYTE_CLASSES)
            + _CLASS_OF_BYTE[texts.data]
        )
        histogram = np.bincount(
            bin_ids, minlength=len(bounds) * len(_BYTE_CLASSES)
        ).reshape(len(bounds), -1)[nonblank]
        self.counts = dict(zip(_BYTE_CLASSES, histogram.T))
        self.word_chars = (
            histogram.sum(axis=1) - self.counts["space"] - self.counts["continuation"]
        )

        self.word_hashes = words.hashes()
        self.n_repeat_words = group_sums(self._repeated_words(), self.word_offsets)
        self.is_duplicate = np.ones(len(nonblank), bool)
        dedup_keys = (
            texts.hashes(self.starts, self.ends)
            + self.text_of.astype(np.uint64) * GOLDEN_RATIO_64
        )
        self.is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False

    def _repeated_words(self) -> np.ndarray:
        window_hashes, offsets = shingle_hashes(
            self.word_hashes, self.words.offsets, WINDOW_WORDS
        )
        window_hashes += (
            offsets_to_group_ids(offsets).astype(np.uint64) * GOLDEN_RATIO_64
        )
        order = np.argsort(window_hashes)
        matches = np.flatnonzero(np.diff(window_hashes[order]) == 0)
        first_words = concat_ranges(self.words.offsets[:-1], np.diff(offsets))[
            order[np.append(matches, matches + 1)]
        ]
        is_repeated = np.zeros(len(self.words), bool)
        for shift in range(WINDOW_WORDS):
            is_repeated[first_words + shift] = True
        return is_repeated

    def _notices(self) -> np.ndarray:
        short_indices = np.flatnonzero(self.n_words <= MAX_NOTICE_WORDS)
        lengths = (self.ends - self.starts)[short_indices]
        buffers = (
            lengths_to_offsets(lengths),
            self.texts.data[concat_ranges(self.starts[short_indices], lengths)],
        )
        lines = pa.Array.from_buffers(
            pa.large_string(), len(short_indices), [None, *map(pa.py_buffer, buffers)]
        )
        is_notice = np.zeros(len(self.starts), bool)
        is_notice[short_indices] = pc.match_substring_regex(
            lines, NOTICE_PATTERN
        ).to_numpy(zero_copy_only=False)
        return is_notice

    def features(self) -> np.ndarray:
        """Return one feature row per line. Ratios are smoothed so one unusual word cannot dominate a short line."""
        word_denom = self.n_words + 2
        char_denom = self.word_chars + 10
        line_indices = np.arange(len(self.starts))
        repeats_previous = self.word_hashes == np.roll(self.word_hashes, 1)
        repeats_previous[self.word_offsets[:-1]] = False
        last_bytes = self.texts.data[self.words.ends[self.word_offsets[1:] - 1] - 1]
        features_by_name = {
            "bias": np.ones(len(line_indices)),
            "log_words": np.log(np.minimum(self.n_words, 100)) / 4,
            "long_words": np.clip(np.log(self.word_chars / word_denom / 12), 0, 1),
            "symbols_per_word": np.minimum(self.counts["symbol"] / word_denom, 1),
            "exclamations_per_word": np.minimum(
                self.counts["exclamation"] / word_denom, 1
            ),
            "upper_share": self.counts["upper"] / char_denom,
            "digit_share": self.counts["digit"] / char_denom,
            "stutter_share": group_sums(repeats_previous, self.word_offsets)
            / word_denom,
            "repeat_share": self.n_repeat_words / word_denom,
            "ends_sentence": np.isin(last_bytes, list(b".?")),
            "is_first": line_indices == self.offsets[self.text_of],
            "is_last": line_indices == self.offsets[self.text_of + 1] - 1,
            "is_duplicate": self.is_duplicate,
            "is_notice": self._notices(),
        }
        return np.column_stack(
            [features_by_name[name] for name in PRIOR_WEIGHTS]
        ).astype(np.float32)


def _extract_feature_columns(column: pa.Array) -> Columns:
    lines = _Lines(column)
    return {
        "features": to_list_array(
            lines.features().ravel(), lines.offsets * len(PRIOR_WEIGHTS)
        )
    }


def _assess_batch(column: pa.Array, model: ChainCrf, rules: QualityRules) -> Columns:
    lines = _Lines(column)
    doc_sums = partial(group_sums, offsets=lines.offsets)
    is_content = model.decode(lines.features(), lines.offsets)
    n_words = doc_sums(lines.n_words)
    word_chars = doc_sums(lines.word_chars)
    n_repeat_words = doc_sums(lines.n_repeat_words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    content_share = doc_sums(lines.word_chars * is_content) / np.maximum(word_chars, 1)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": doc_sums(lines.counts["symbol"]),
        "n_dup_lines": doc_sums(lines.is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": to_list_array(
            lines.numbers[~is_content], lengths_to_offsets(doc_sums(~is_content))
        ),
    }
