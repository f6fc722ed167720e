"""Streaming Viterbi segmentation over the pieces of a SentencePiece model.

The search consumes one character at a time. Its window holds the best path to each boundary where an incomplete piece
may start, so the window size is bounded by the length of the longest piece. The common prefix of those paths can no
longer change and is committed.

For a unigram model, a path's score is the sum of its pieces' log probabilities. BPE scores are merge ranks, which
cannot be summed meaningfully. However, a sequence of pieces is the BPE encoding if and only if every adjacent pair is
the encoding of its own text, so a BPE transition scores 0 if it satisfies that rule and -inf otherwise. In both cases
the best path is the segmentation that the model was trained to produce.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

# Maximum number of transitions cached per Python worker, at about 400 bytes each.
MAX_REMEMBERED_STEPS = 500_000

# One entry per boundary: (text read since the boundary, best path score, uncommitted pieces of the best path).
Window = list[tuple[str, float, tuple[str, ...]]]
INITIAL_WINDOW: Window = [("", 0.0, ())]


class _State(dict):
    """A window and its cached transitions, mapping each next character to (committed pieces, next state)."""

    __slots__ = ("window",)

    def __init__(self, window: Window):
        self.window = window


class StreamingViterbi:
    """Incremental segmenter. `scores` maps each piece to its log probability, or its merge priority if `merges` is set.

    An out-of-vocabulary character is emitted as its own piece.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._scores, self._merges = scores, merges
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._unknown_score = min(scores.values()) - 10
        self._states = {(): _State(INITIAL_WINDOW)}
        self._n_steps = 0
        self._gains: dict[tuple[str, ...], float] = {}
        self._shared = {piece: piece for piece in scores}

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Segment a text of any length, yielding each piece as soon as it is committed."""
        window = INITIAL_WINDOW
        for character in characters:
            committed, window = self.advance(window, character)
            yield from committed
        yield from window[-1][2]

    def segment_word(self, word: str) -> tuple[str, ...]:
        """Segment a short text. Transitions are cached by uncommitted text, which fully determines the window."""
        if self._n_steps >= MAX_REMEMBERED_STEPS:
            self._forget_steps()
        state, pieces = self._states[()], ()
        for character in word:
            committed, state = state.get(character) or self._learn_step(
                state, character
            )
            pieces += committed
        return pieces + state.window[-1][2]

    def advance(self, window: Window, character: str) -> tuple[tuple[str, ...], Window]:
        """Consume a character. Return the committed pieces and the next window, whose last path ends at the character."""
        next_window, best_score, best_path = [], -math.inf, ()
        for suffix, score, pieces in window:
            piece = self._shared.get(suffix + character) if suffix else character
            if (
                piece
                and (total := score + self._gain(pieces[-1:] + (piece,))) > best_score
            ):
                best_score, best_path = total, (*pieces, piece)
            if suffix + character in self._beginnings:
                next_window.append((suffix + character, score, pieces))
        next_window.append(("", best_score, best_path))
        common_prefix = next_window[0][2]
        for _, _, pieces in next_window:
            while pieces[: len(common_prefix)] != common_prefix:
                common_prefix = common_prefix[:-1]
        if common_prefix:
            next_window = [
                (suffix, score - best_score, pieces[len(common_prefix) :])
                for suffix, score, pieces in next_window
            ]
        return common_prefix, next_window

    def _learn_step(
        self, state: _State, character: str
    ) -> tuple[tuple[str, ...], _State]:
        committed, window = self.advance(state.window, character)
        uncommitted = window[-1][2]
        if uncommitted not in self._states:
            self._states[uncommitted] = _State(window)
        self._n_steps += 1
        state[character] = transition = committed, self._states[uncommitted]
        return transition

    def _forget_steps(self) -> None:
        """Reset the transition cache. States form reference cycles, so clear each one to free memory immediately."""
        for state in self._states.values():
            state.clear()
        self._states, self._n_steps = {(): _State(INITIAL_WINDOW)}, 0

    def _gain(self, ngram: tuple[str, ...]) -> float:
        """Return the score that the last piece of a unigram or bigram adds to a path."""
        if not self._merges:
            return self._scores.get(ngram[-1], self._unknown_score)
        score = self._gains.get(ngram)
        if score is None:
            if len(self._gains) >= MAX_REMEMBERED_STEPS:
                self._gains.clear()
            self._gains[ngram] = score = (
                0.0 if self._merged("".join(ngram)) == ngram else -math.inf
            )
        return score

    def _merged(self, text: str) -> tuple[str, ...]:
        """Apply BPE merges to the text of one or two pieces, highest priority first and leftmost on ties."""
        symbols = list(text)
        while True:
            pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
            candidates = [
                (-self._scores[piece], position, piece)
                for position, piece in pairs
                if piece in self._scores
            ]
            if not candidates:
                return tuple(symbols)
            _, position, piece = min(candidates)
            symbols[position : position + 2] = [piece]
