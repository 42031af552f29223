"""Licence templates with optional and replaceable regions, compiled to word-level automata.

The markup follows the SPDX licence list: ``<<beginOptional>> ... <<endOptional>>`` may nest, and
``<<var;name="holder";original="...";match=".+">>`` is a placeholder for user-supplied text. A
``match`` that lists literal alternatives, such as ``"software|materials"``, accepts only those. Any
other pattern accepts up to ``MAX_REPLACED_WORDS`` words, unless an attribute such as ``words="5"``
sets the limit. Case, punctuation and line breaks are ignored; all other text must match exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

MAX_REPLACED_WORDS = 30

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP_PATTERN = re.compile(r'<<(beginOptional|endOptional|var)((?:"[^"]*"|[^">])*)>>')
_ATTRIBUTE_PATTERN = re.compile(r'(\w+)="([^"]*)"')


def split_words(text: str) -> list[str]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return _WORD_PATTERN.findall(text.encode().lower().decode())


class Match(NamedTuple):
    """A match over the word range ``[first, end)``; ``worded`` counts its non-wildcard words."""

    first: int
    end: int
    worded: int


class Template:
    """An acyclic nondeterministic finite automaton (NFA) from state 0 to ``accepting``."""

    def __init__(self, label: str, markup: str):
        self.label, self.accepting = label, 0
        self._on_word: dict[tuple[int, str | None], list[int]] = defaultdict(list)
        self._skips: dict[int, list[int]] = defaultdict(list)
        self._mandatory_runs: list[list[str]] = []
        self._compile(markup)
        if not any(self._mandatory_runs):
            raise ValueError(f"The template of {label} has no mandatory wording")
        self._closures: dict[int, set[int]] = {}
        for state in range(self.accepting, -1, -1):
            self._closures[state] = {state}.union(
                *map(self._closures.get, self._skips[state])
            )

    @property
    def anchor(self) -> list[str]:
        """The longest run of words that every match contains."""
        return max(self._mandatory_runs, key=len)

    @property
    def max_words(self) -> int:
        """An upper bound on match length, since every word advances to a higher state."""
        return self.accepting

    def find(self, words: Sequence[str]) -> list[Match]:
        """Return non-overlapping matches, preferring those with the most literal words."""
        matches: list[Match] = []
        for match in self._accepted(words):
            overlapping = [
                other for other in matches[-self.max_words :] if other.end > match.first
            ]
            if match.worded > sum(other.worded for other in overlapping):
                matches[len(matches) - len(overlapping) :] = [match]
        return matches

    def _accepted(self, words: Sequence[str]) -> Iterator[Match]:
        """Simulate the NFA. Each state keeps the thread with most literals, then the shortest."""
        threads: dict[int, tuple[int, int]] = {}
        for position, word in enumerate(words):
            for state in self._closures[0]:
                threads[state] = max(threads.get(state, (0, 0)), (0, position))
            next_threads: dict[int, tuple[int, int]] = {}
            for state, (num_literals, start) in threads.items():
                for symbol, thread in (
                    (word, (num_literals + 1, start)),
                    (None, (num_literals, start)),
                ):
                    for target in self._on_word.get((state, symbol), ()):
                        for next_state in self._closures[target]:
                            next_threads[next_state] = max(
                                next_threads.get(next_state, thread), thread
                            )
            threads = next_threads
            if self.accepting in threads:
                num_literals, start = threads[self.accepting]
                yield Match(start, position + 1, num_literals)

    def _compile(self, markup: str) -> None:
        optional_stack: list[int] = []
        literal, *rest = _MARKUP_PATTERN.split(markup)
        self._add_wording(literal, mandatory=True)
        for tag, attributes, literal in zip(rest[::3], rest[1::3], rest[2::3]):
            if tag == "var":
                self._add_replaceable(dict(_ATTRIBUTE_PATTERN.findall(attributes)))
            elif tag == "beginOptional":
                optional_stack.append(self.accepting)
            elif optional_stack:
                self._join([optional_stack.pop(), self.accepting])
            else:
                raise ValueError(
                    f"The template of {self.label} closes a region that is not open"
                )
            self._add_wording(literal, mandatory=not optional_stack)
        if optional_stack:
            raise ValueError(
                f"The template of {self.label} leaves an optional region open"
            )

    def _add_wording(self, literal: str, mandatory: bool) -> None:
        self._chain(self.accepting, split_words(literal))
        if mandatory:
            self._mandatory_runs.append(split_words(literal))

    def _add_replaceable(self, attributes: dict[str, str]) -> None:
        start_state = self.accepting
        pattern = attributes.get("match", ".+")
        if re.fullmatch(r"[\w |-]+", pattern):
            self._join(
                [
                    self._chain(start_state, split_words(choice))
                    for choice in pattern.split("|")
                ]
            )
        else:
            end_state = self._chain(
                start_state, [None] * int(attributes.get("words", MAX_REPLACED_WORDS))
            )
            self._join(range(start_state, end_state + 1))

    def _chain(self, state: int, symbols: Sequence[str | None]) -> int:
        """Add a path from ``state`` and return its end state. ``None`` matches any word."""
        for symbol in symbols:
            self.accepting += 1
            self._on_word[state, symbol].append(self.accepting)
            state = self.accepting
        return state

    def _join(self, states: Sequence[int]) -> None:
        self.accepting += 1
        for state in states:
            self._skips[state].append(self.accepting)
