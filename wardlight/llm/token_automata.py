"""Compile templates with optional sections and wildcards into word-level automata.

The markup has three constructs, which can be nested:

* ``[all rights reserved]`` is optional;
* ``(license|licence)`` matches one of the alternatives;
* ``{holder:20}`` is a wildcard that matches 0 to 20 words.

All other words are mandatory. Matching ignores punctuation, whitespace and ASCII case.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from wardlight.llm.columns import TERM_PATTERN

_MARKUP = re.compile(rf"\{{\w+:\d+\}}|[\[\]()|{{}}]|{TERM_PATTERN}")
_CLOSING = {"[": "]", "(": ")"}
_START = 0


class Match(NamedTuple):
    """A template match over words ``[start, end)``, of which ``fixed_words`` matched literally."""

    start: int
    end: int
    fixed_words: int


class TokenAutomaton:
    """A position automaton with one state per literal word and wildcard position in a template."""

    def __init__(self, markup: str):
        self.mandatory_words: set[str] = set()
        self._on_word: list[dict[str, list[int]]] = [defaultdict(list)]
        self._on_any: list[list[int]] = [[]]
        symbols = iter(_MARKUP.findall(markup.encode().lower().decode()))
        self._accepting = self._compile(symbols, {_START}, closing=None)
        if _START in self._accepting or self._on_any[_START]:
            raise ValueError(
                f"A template must have wording, and begin with it: {markup!r}"
            )

    @property
    def words(self) -> set[str]:
        """All literal words in the template."""
        return {word for transitions in self._on_word for word in transitions}

    def find(self, words: Sequence[str | None]) -> list[Match]:
        """Return non-overlapping matches, preferring the leftmost, then the most literal words.

        All paths advance together, one word at a time, and each state keeps only its best path.
        There is no backtracking, so the scan is linear in the number of words.
        """
        first_words = self._on_word[_START]
        paths: dict[int, tuple[int, int]] = {}
        candidates = []
        for position, word in enumerate(words):
            if word in first_words:
                paths[_START] = (0, position)
            if paths:
                paths = self._advance(paths, word)
                for state in self._accepting.intersection(paths):
                    fixed_words, start = paths[state]
                    candidates.append(Match(start, position + 1, fixed_words))

        matches: list[Match] = []
        for match in sorted(
            candidates, key=lambda match: (match.start, -match.fixed_words, match.end)
        ):
            if not matches or match.start >= matches[-1].end:
                matches.append(match)
        return matches

    def _advance(self, paths: dict[int, tuple[int, int]], word: str | None) -> dict:
        """Advance each path, stored as ``(fixed_words, start)``, by one word."""
        next_paths: dict[int, tuple[int, int]] = {}
        for state, (fixed_words, start) in paths.items():
            for gain, targets in (1, self._on_word[state].get(word, ())), (
                0,
                self._on_any[state],
            ):
                for target in targets:
                    next_paths[target] = max(
                        next_paths.get(target, (0, 0)), (fixed_words + gain, start)
                    )
        return next_paths

    def _compile(
        self, symbols: Iterator[str], entry_states: set[int], closing: str | None
    ) -> set[int]:
        """Compile symbols up to ``closing`` from ``entry_states`` and return the exit states."""
        exit_states: set[int] = set()
        current = entry_states
        for symbol in symbols:
            if symbol == closing:
                return exit_states | current
            if symbol == "|" and closing:
                exit_states = exit_states | current
                current = entry_states
            elif symbol in _CLOSING:
                bypass_states = current if symbol == "[" else set()
                current = bypass_states | self._compile(
                    symbols, current, _CLOSING[symbol]
                )
            elif symbol in "])|{}":
                raise ValueError(f"Unexpected {symbol!r} in a template")
            elif symbol.startswith("{"):
                wildcard_states = current
                for _ in range(int(symbol[:-1].partition(":")[2])):
                    wildcard_states = {self._add_state(wildcard_states, None)}
                    current = current | wildcard_states
            else:
                current = {self._add_state(current, symbol)}
                if closing is None:
                    self.mandatory_words.add(symbol)
        if closing:
            raise ValueError(f"Missing {closing!r} in a template")
        return current

    def _add_state(self, sources: set[int], word: str | None) -> int:
        state = len(self._on_word)
        self._on_word.append(defaultdict(list))
        self._on_any.append([])
        for source in sources:
            (
                self._on_any[source] if word is None else self._on_word[source][word]
            ).append(state)
        return state
