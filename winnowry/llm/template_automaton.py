"""Compile marked-up text templates into word-level automata.

The markup follows the SPDX license template syntax. ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional
text and can be nested. ``<<var;name="holder";words="1,12">>`` matches any 1 to 12 words, and
``<<var;name="spelling";match="license|licence">>`` matches one of the listed alternatives. All other words are
mandatory and must match exactly. Matching ignores ASCII case, punctuation and whitespace.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from winnowry.llm.words import normalized_words

_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE_PATTERN = re.compile(r'(\w+)="(.*?)"', re.DOTALL)
_DEFAULT_WORD_RANGE = "0,20"
_ANY_WORD = None
_START_STATE = 0


class Template:
    """A nondeterministic finite automaton (NFA) whose states are each entered on one template word or a wildcard."""

    def __init__(self, label: str, markup: str):
        self.label = label
        self.mandatory: set[bytes] = set()
        self._moves: list[dict[bytes | None, list[int]]] = [defaultdict(list)]
        # The frontier holds the states the next word can follow. The stack saves it for each open optional region.
        frontier, optional_stack = {_START_STATE}, []
        for index, part in enumerate(_TAG_PATTERN.split(markup)):
            if index % 2 == 0:
                words = normalized_words(part.encode())
                frontier = self._append(frontier, words)
                self.mandatory.update(() if optional_stack else words)
            elif part == "beginOptional":
                optional_stack.append(frontier)
            elif part == "endOptional" and optional_stack:
                frontier = frontier | optional_stack.pop()
            elif part.partition(";")[0] == "var":
                frontier = self._append_variable(
                    frontier, dict(_ATTRIBUTE_PATTERN.findall(part))
                )
            else:
                raise ValueError(
                    f"Template {label} has an unknown or unmatched tag: <<{part}>>"
                )
        if optional_stack or not self.mandatory:
            raise ValueError(
                f"Template {label} must close its optional regions and have mandatory wording."
            )
        self._accepting = frontier

    def _append(self, frontier: set[int], words: Sequence[bytes | None]) -> set[int]:
        for word in words:
            for state in frontier:
                self._moves[state][word].append(len(self._moves))
            frontier = {len(self._moves)}
            self._moves.append(defaultdict(list))
        return frontier

    def _append_variable(
        self, frontier: set[int], attributes: dict[str, str]
    ) -> set[int]:
        if "match" in attributes:
            alternatives = attributes["match"].encode().split(b"|")
            return set().union(
                *(
                    self._append(frontier, normalized_words(phrase))
                    for phrase in alternatives
                )
            )
        min_words, max_words = map(
            int, attributes.get("words", _DEFAULT_WORD_RANGE).split(",")
        )
        frontier = tail = self._append(frontier, [_ANY_WORD] * min_words)
        for _ in range(max_words - min_words):
            tail = self._append(tail, [_ANY_WORD])
            frontier = frontier | tail
        return frontier

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the longest matching word range ``[start, end)`` for each position where a match ends."""
        start_transitions = self._moves[_START_STATE]
        starts_with_wildcard = _ANY_WORD in start_transitions
        start_by_state: dict[int, int] = {}
        for index, word in enumerate(words):
            if not (
                start_by_state or starts_with_wildcard or word in start_transitions
            ):
                continue
            start_by_state[_START_STATE] = index
            # Active states are ordered by match start, so the first transition into a state has the earliest start.
            next_states: dict[int, int] = {}
            for state, start in start_by_state.items():
                transitions = self._moves[state]
                for target in (
                    *transitions.get(word, ()),
                    *transitions.get(_ANY_WORD, ()),
                ):
                    next_states.setdefault(target, start)
            start_by_state = next_states
            if accepted := self._accepting & next_states.keys():
                yield min(map(next_states.get, accepted)), index + 1
