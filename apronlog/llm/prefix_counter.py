"""Compute the exact BPE token count of every prefix of a word using dynamic programming.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So among the tokens ending at a
given position, exactly one can follow the last token of the preceding prefix, and

    count[end] = count[end - len(token)] + 1.

A prefix encoded on its own ends in an end-of-word token, so each position has two counts: an open count
(no end-of-word suffix) that later positions build on, and a closed count (with the suffix) that is returned.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from string import ascii_letters

from tokenizers import Tokenizer

# Maximum number of cached state transitions; about 150 MB per Python worker.
MAX_STEPS = 500_000

_LONGEST_CONTRACTION = len("'re")


class _MergeRules:
    """BPE merge rules for a vocabulary. Tokens use its byte-level alphabet, with one character per byte."""

    def __init__(self, model: dict):
        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self.word_end = model["end_of_word_suffix"]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        base_tokens = (
            token
            for token in model["vocab"]
            if len(token.removesuffix(self.word_end)) == 1
        )
        # Map each token the encoder can produce to the (rank, left, right) merge that creates it.
        self.origins = {token: (-1, "", "") for token in base_tokens}
        for rank, (left, right) in enumerate(pairs):
            if (
                left in self.origins
                and right in self.origins
                and self.stay_apart(left, right, until=rank)
            ):
                self.origins[left + right] = rank, left, right
        stripped_tokens = {token.removesuffix(self.word_end) for token in self.origins}
        self.longest = max(map(len, stripped_tokens))
        self.beginnings = {
            token[:end] for token in stripped_tokens for end in range(1, len(token) + 1)
        }

    def stay_apart(self, left: str, right: str, until: float = float("inf")) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary while the two tokens are built."""
        while self._ranks.get((left, right), until) >= until:
            (left_rank, _, left_inner), (right_rank, right_inner, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                left, until = left_inner, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, until = right_inner, right_rank + 1
            else:
                return True
        return False


class PrefixCounter:
    """Prefix token counter that matches ``tokenizers``, using the definition's normaliser and pre-tokenizer."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merges = _MergeRules(config["model"])
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._normalize_character = lru_cache(maxsize=1 << 16)(self._normalize)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        pieces = [piece for piece, _ in self._split(self._normalize(ascii_letters))]
        self._keeps_letters_together = pieces == [ascii_letters.lower()] and not any(
            map(str.isalpha, special_tokens)
        )
        self._forget()

    def counts(self, word: str) -> list[int]:
        """Return the token count of each non-empty prefix of ``word``, shortest first."""
        if len(self._steps) > MAX_STEPS:
            self._forget()
        if self._keeps_letters_together and word.isascii() and word.isalpha():
            return self._piece_counts(word.lower())
        *segments, tail = self._specials.split(word)
        counts, base_count = [], 0
        for plain_text, special_token in zip(segments[::2], segments[1::2]):
            # An incomplete special token is tokenized as ordinary text.
            segment_counts = self._plain_counts(plain_text + special_token[:-1])
            counts += [base_count + count for count in segment_counts[1:]]
            base_count += segment_counts[len(plain_text)] + 1
            counts.append(base_count)
        segment_counts = self._plain_counts(tail)[1:]
        return (
            counts + [base_count + count for count in segment_counts]
            if counts
            else segment_counts
        )

    def _plain_counts(self, text: str) -> list[int]:
        """Return prefix token counts, including the empty prefix, for text without special tokens."""
        normalized = self._normalize(text)
        prefix_counts = self._normal_counts(normalized)
        if text.isascii() and len(normalized) == len(text):
            return prefix_counts
        counts = [0]
        n_matched = 0
        pending = ""
        mismatches = {}
        for character in text:
            pending += character
            suffix = (
                self._normalize(pending)
                if len(pending) > 1
                else self._normalize_character(character)
            )
            if normalized.startswith(suffix, n_matched):
                n_matched, pending = n_matched + len(suffix), ""
            else:
                mismatches[len(counts)] = n_matched, suffix
            counts.append(prefix_counts[n_matched])
        for index, count in zip(
            mismatches,
            self._detour_counts(normalized, prefix_counts, mismatches.values()),
        ):
            counts[index] = count
        return counts

    def _detour_counts(
        self, normalized: str, counts: list[int], mismatches: Iterable[tuple[int, str]]
    ) -> Iterator[int]:
        """Yield the token count of ``normalized[:n_matched] + suffix`` for each mismatch, in position order.

        A mismatch occurs when a prefix ends inside a combining sequence, such as between a letter and its accent.
        """
        pieces, cursor = self._split(normalized), -1
        starts = [start for _, (start, _) in pieces]
        for n_matched, suffix in mismatches:
            piece_index = bisect_left(starts, n_matched) - 1
            symbols, (start, end) = (
                pieces[piece_index] if piece_index >= 0 else ("", (0, 0))
            )
            if not start + _LONGEST_CONTRACTION < n_matched <= end:
                # A lone apostrophe is the only preceding piece that could combine with the text after it.
                start -= piece_index > 0 and pieces[piece_index - 1] == (
                    "'",
                    (start - 1, start),
                )
                yield counts[start] + self._normal_counts(
                    normalized[start:n_matched] + suffix
                )[-1]
                continue
            # This far into a piece, its leading characters determine how much of the suffix belongs to it.
            if cursor <= start:
                state, open_counts, cursor = 0, [0], start
            offset = len(open_counts) - 1
            state, _ = self._walk(
                state,
                open_counts,
                symbols[offset : offset + len(normalized[cursor:n_matched].encode())],
            )
            head, cursor = normalized[start : start + _LONGEST_CONTRACTION], n_matched
            first_piece, *other_pieces = (
                piece for piece, _ in self._split(head + suffix)
            )
            _, closed_counts = self._walk(
                state,
                open_counts[-self._merges.longest :],
                first_piece[len(head.encode()) :],
            )
            extended_count = (
                counts[start] + closed_counts[-1]
                if closed_counts
                else counts[n_matched]
            )
            yield extended_count + sum(
                self._piece_counts(other_piece)[-1] for other_piece in other_pieces
            )

    def _normal_counts(self, normalized: str) -> list[int]:
        """Return prefix token counts for normalised text, encoding each pre-tokenized piece independently."""
        prefix_counts = [0]
        for symbols, (start, end) in self._split(normalized):
            base_count, counts = prefix_counts[-1], self._piece_counts(symbols)
            if len(symbols) != end - start:
                counts = [
                    counts[stop - 1]
                    for stop in accumulate(
                        len(char.encode()) for char in normalized[start:end]
                    )
                ]
            elif len(symbols) == _LONGEST_CONTRACTION and symbols[0] == "'":
                # When truncated, a contraction such as 're splits into two pieces.
                counts[1] = self._normal_counts(normalized[start : start + 2])[-1]
            prefix_counts += [base_count] * (start + 1 - len(prefix_counts))
            prefix_counts += (
                [base_count + count for count in counts] if base_count else counts
            )
        return prefix_counts + [prefix_counts[-1]] * (
            len(normalized) + 1 - len(prefix_counts)
        )

    def _piece_counts(self, symbols: str) -> list[int]:
        return self._walk(0, [0], symbols)[1]

    def _walk(
        self, state: int, open_counts: list[int], symbols: str
    ) -> tuple[int, list[int]]:
        """Consume ``symbols``, extending ``open_counts`` in place, and return the new state and closed counts."""
        transitions, closed_counts = self._steps, []
        for symbol in symbols:
            state, open_length, closed_length = transitions.get(
                (state, symbol)
            ) or self._step(state, symbol)
            closed_counts.append(open_counts[-closed_length] + 1)
            open_counts.append(open_counts[-open_length] + 1)
        return state, closed_counts

    def _step(self, state: int, symbol: str) -> tuple[int, int, int]:
        """Compute and cache a transition: the next state and the lengths of the last open and closed tokens.

        A state lists the suffixes of the current prefix that could start a token, each with its preceding token.
        """
        merges = self._merges
        candidates = []
        last_open = ""
        last_closed = ""
        for token_prefix, before in self._states[state]:
            if (token := token_prefix + symbol) in merges.beginnings:
                candidates.append((token, before))
                if not last_open and self._follows(before, token):
                    last_open = token
                if not last_closed and self._follows(before, token + merges.word_end):
                    last_closed = token
        next_state = (*candidates, ("", last_open))
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        transition = self._steps[state, symbol] = (
            self._numbers[next_state],
            len(last_open),
            len(last_closed),
        )
        return transition

    def _follows(self, before: str, token: str) -> bool:
        return token in self._merges.origins and (
            not before or self._merges.stay_apart(before, token)
        )

    def _forget(self) -> None:
        self._states, self._numbers, self._steps = [(("", ""),)], {}, {}
