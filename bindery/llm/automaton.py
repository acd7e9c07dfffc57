"""Compile marked-up templates into a single word-level automaton.

The markup follows that of the SPDX license list, with replaceable regions measured in words::

    <<beginOptional>> ... <<endOptional>>     optional region; may be nested
    <<var;name=holder;words=1-12>>            any 1 to 12 words
    <<var;name=verb;match=licensed|put out>>  one of these alternatives

Everything else is required and must match word for word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE_PATTERN = re.compile(
    r"var;name=\w+;(?:words=(\d+)-(\d+)|match=(.+))", re.DOTALL
)
_START_STATE = 0
_ANY_WORD = None


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) with one state per template word.

    ``anchors`` holds one required word per template; a text containing none of them cannot match.
    """

    def __init__(self, templates: Sequence[str], tokenize: Callable[[str], list[str]]):
        self._moves: list[dict[str | None, list[int]]] = [{}]
        self._accepted: dict[int, int] = {}
        self.anchors: set[str] = set()
        for template_index, markup in enumerate(templates):
            self._accepted |= dict.fromkeys(
                self._compile(markup, tokenize), template_index
            )

    def find(self, words: Sequence[str]) -> list[tuple[int, int, int]]:
        """Return ``(start, template, end)`` for each longest match, in ascending order."""
        match_ends = {}
        start_transitions = self._moves[_START_STATE]
        active: dict[int, int] = {}
        for position, word in enumerate(words):
            if (
                not active
                and word not in start_transitions
                and _ANY_WORD not in start_transitions
            ):
                continue
            # States are ordered by start position, so converging paths keep the earliest start.
            previous = active | {_START_STATE: position}
            active = {}
            for state, start in previous.items():
                transitions = self._moves[state]
                for next_state in (
                    *transitions.get(word, ()),
                    *transitions.get(_ANY_WORD, ()),
                ):
                    active.setdefault(next_state, start)
            for state in active.keys() & self._accepted.keys():
                match_ends[active[state], self._accepted[state]] = position + 1
        return sorted((*match, end) for match, end in match_ends.items())

    def _compile(self, markup: str, tokenize: Callable[[str], list[str]]) -> set[int]:
        """Add a template's states to the automaton and return its accepting states."""
        end_states, optional_stack, required_words = {_START_STATE}, [], []
        for index, part in enumerate(_TAG_PATTERN.split(markup)):
            if index % 2 == 0:
                end_states = self._chain(end_states, tokenize(part))
                required_words += [] if optional_stack else tokenize(part)
            elif part == "beginOptional":
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif variable_match := _VARIABLE_PATTERN.fullmatch(part):
                min_words, max_words, alternatives = variable_match.groups()
                if alternatives:
                    branches = [
                        self._chain(end_states, tokenize(alt))
                        for alt in alternatives.split("|")
                    ]
                else:
                    branches = [end_states]
                    for _ in range(int(max_words)):
                        branches.append(self._chain(branches[-1], [_ANY_WORD]))
                    branches = branches[int(min_words) :]
                end_states = set().union(*branches)
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_stack or not required_words:
            raise ValueError(
                "a template must close its regions and have mandatory wording"
            )
        self.anchors.add(max(required_words, key=len))
        return end_states

    def _chain(self, end_states: set[int], words: Sequence[str | None]) -> set[int]:
        for word in words:
            for state in end_states:
                self._moves[state].setdefault(word, []).append(len(self._moves))
            end_states = {len(self._moves)}
            self._moves.append({})
        return end_states
