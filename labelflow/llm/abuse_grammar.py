"""A weighted finite-state grammar for scoring abusive clauses.

Five transducers each read a clause's symbols and emit one symbol and one weight per input symbol.
The first two detect insults and threats and emit ``ABUSE``; the others reweight it for target,
negation and reported speech. They compose into a single automaton, in which weights multiply along
the cascade and a clause's score is the sum over its ``ABUSE`` arcs.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable, Iterable
from dataclasses import dataclass, replace
from functools import reduce

SYMBOLS = range(19)
(
    OTHER,
    INSULT,
    INTENSIFIER,
    CURSE,
    INTENT,
    VIOLENCE,
    WISH,
    DEATH,
    TARGET,
    REFLEXIVE,
    COPULA,
    NEGATION,
    SPEAKER,
    REPORT,
    PAUSE,
    OPEN_QUOTE,
    CLOSE_QUOTE,
    CLAUSE_END,
    ABUSE,
) = SYMBOLS

# A clause without any of these symbols scores zero.
TRIGGERS = INSULT, CURSE, VIOLENCE, WISH

# Scope of a cue, in words. Longer runs of other words all have the same effect.
CONTEXT_WINDOW = 4

# Built-in lexicon for each symbol. Additional insults, in any language, are learned from labels.
WORDS_BY_SYMBOL = {
    INSULT: "idiot idiots moron morons stupid dumb fool fools imbecile loser losers jerk bastard "
    "scum trash pathetic worthless disgusting clown asshole assholes bitch bitches cretin "
    "dickhead dumbass halfwit lowlife scumbag twat wanker",
    INTENSIFIER: "absolute bloody complete damn fucking such total utter",
    CURSE: "fuck",
    INTENT: "will ll gonna going shall should must",
    VIOLENCE: "kill murder stab shoot strangle hurt beat punch burn destroy",
    WISH: "hope wish",
    DEATH: "die dies dead rot rots",
    TARGET: "you your he she him her they them",
    REFLEXIVE: "yourself yourselves",
    COPULA: "are re is s were was be being look looks sound sounds",
    NEGATION: "not never no nobody nothing neither nor t",
    SPEAKER: "i we",
    REPORT: "said says wrote writes called calls claimed claims quoted reported shouted",
    PAUSE: "but however",
}

_PERSON_SYMBOLS = TARGET, REFLEXIVE
_BOUNDARY_SYMBOLS = PAUSE, OPEN_QUOTE, CLAUSE_END
_DIRECT_ADDRESS_WINDOW = 2

_Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """Deterministic transducer: ``step(state, symbol)`` returns (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, int], _Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which consumes this transducer's output."""

        def step(state: tuple, symbol: int) -> _Arc:
            self_state, intermediate, weight = self.step(state[0], symbol)
            other_state, output, other_weight = other.step(state[1], intermediate)
            return (self_state, other_state), output, weight * other_weight

        return Transducer((self.start, other.start), step)

    def after(self, symbol: int) -> Transducer:
        """Return a copy whose start state is the state reached by reading ``symbol``."""
        return replace(self, start=self.step(self.start, symbol)[0])


def _build_phrase_transducer(
    *pattern: Collection[int], gaps: tuple[int, ...], weight: float
) -> Transducer:
    """Match one symbol per set, in order and at most ``gaps`` words apart, then emit ``ABUSE``."""

    def step(state: tuple[int, int], symbol: int) -> _Arc:
        matched, words_left = state
        if symbol in pattern[matched]:
            if matched == len(gaps):
                return (0, 0), ABUSE, weight
            return (matched + 1, gaps[matched]), symbol, 1.0
        if symbol in pattern[0]:
            return (1, gaps[0]), symbol, 1.0
        can_skip = words_left and symbol not in (*_BOUNDARY_SYMBOLS, *_PERSON_SYMBOLS)
        return (matched, words_left - 1) if can_skip else (0, 0), symbol, 1.0

    return Transducer((0, 0), step)


def _insult_step(is_intensified: bool, symbol: int) -> _Arc:
    """Emit ``ABUSE`` for an insult, upweighted directly after an intensifier or another insult."""
    if symbol == INSULT:
        return True, ABUSE, 1.5 if is_intensified else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _target_step(state: tuple[int, bool], symbol: int) -> _Arc:
    """Upweight abuse that addresses or describes a person, including after "nothing but"."""
    words_left, follows_negation = state
    weight = 3.0 if words_left and symbol == ABUSE else 1.0
    if symbol in _PERSON_SYMBOLS:
        words_left = _DIRECT_ADDRESS_WINDOW
    elif symbol == COPULA and words_left:
        words_left = CONTEXT_WINDOW
    elif symbol == PAUSE and not follows_negation:
        words_left = 0
    elif symbol not in (INTENSIFIER, ABUSE):
        words_left = max(words_left - 1, 0)
    return (words_left, symbol == NEGATION), symbol, weight


def _negation_step(state: tuple[int, bool], symbol: int) -> _Arc:
    """Downweight abuse shortly after a negation, unless a pause or direct address intervenes."""
    words_left, is_address = state
    weight = 0.1 if words_left and symbol == ABUSE and not is_address else 1.0
    if symbol in (NEGATION, PAUSE):
        words_left = CONTEXT_WINDOW if symbol == NEGATION else 0
    elif symbol not in (TARGET, COPULA):
        words_left = max(words_left - 1, 0)
    return (
        (words_left, symbol == TARGET or (is_address and symbol == INTENSIFIER)),
        symbol,
        weight,
    )


def _reported_speech_step(state: tuple[bool, bool], symbol: int) -> _Arc:
    """Downweight abuse inside quotes or after a reporting verb that is not in the first person."""
    is_reported, follows_speaker = state
    weight = 0.15 if is_reported and symbol == ABUSE else 1.0
    starts_report = symbol == OPEN_QUOTE or (symbol == REPORT and not follows_speaker)
    return (
        (starts_report or (is_reported and symbol != CLOSE_QUOTE), symbol == SPEAKER),
        symbol,
        weight,
    )


_CURSING = _build_phrase_transducer([CURSE], _PERSON_SYMBOLS, gaps=(0,), weight=3.0)
_THREAT = _build_phrase_transducer(
    [INTENT], [VIOLENCE], _PERSON_SYMBOLS, gaps=(2, 2), weight=4.0
)
_SELF_HARM_INCITEMENT = _build_phrase_transducer(
    _BOUNDARY_SYMBOLS, [VIOLENCE], [REFLEXIVE], gaps=(1, 0), weight=4.0
).after(CLAUSE_END)
_DEATH_WISH = _build_phrase_transducer(
    [WISH], [TARGET], [DEATH], gaps=(1, 2), weight=4.0
)

CASCADE = (
    Transducer(False, _insult_step).then(_CURSING),
    _THREAT.then(_SELF_HARM_INCITEMENT).then(_DEATH_WISH),
    Transducer((0, False), _target_step),
    Transducer((0, False), _negation_step),
    Transducer((False, False), _reported_speech_step),
)


class Automaton:
    """The composed cascade. Its finite set of arcs is computed lazily and cached."""

    def __init__(self, cascade: Iterable[Transducer] = CASCADE):
        self._composed = reduce(Transducer.then, cascade)
        self._states = [self._composed.start]
        self._numbers = {self._composed.start: 0}
        self._arcs: dict[tuple[int, int], tuple[int, float]] = {}

    def score(self, symbols: Iterable[int], weights: Iterable[float]) -> float:
        """Score one clause from its symbols and their lexicon weights."""
        state, total = 0, 0.0
        for symbol, weight in zip(symbols, weights):
            state, score = self._arcs.get((state, symbol)) or self._add_arc(
                state, symbol
            )
            total += score * weight
        return total

    def _add_arc(self, state: int, symbol: int) -> tuple[int, float]:
        next_state, output, weight = self._composed.step(self._states[state], symbol)
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        self._arcs[state, symbol] = self._numbers[next_state], (
            weight if output == ABUSE else 0.0
        )
        return self._arcs[state, symbol]
