"""Probabilistic automata inferred from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994).

The examples are inserted into a prefix tree over character classes. States whose suffix distributions are
indistinguishable under a Hoeffding test are merged, which turns a run of random characters into a loop and
leaves a fixed prefix as a chain. Each state also learns an emission distribution within each class.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

_END = ""
_OTHER = "\N{REPLACEMENT CHARACTER}"
# Letters and digits fall into three classes; each punctuation mark is a class of its own.
_CLASS_OF = {
    symbol: members[:1]
    for members in (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        *string.punctuation,
        _OTHER,
    )
    for symbol in members
} | {_END: _END}
_UNSEEN_COUNT = 0.01


@dataclass(frozen=True)
class Automaton:
    """Per-state map of symbol to (log-probability, next state). The last state is a sink for unseen transitions."""

    steps: Sequence[dict[str, tuple[float, int]]]

    @classmethod
    def infer(cls, examples: Iterable[str], significance: float = 0.001) -> "Automaton":
        """Infer an automaton from examples. A lower ``significance`` merges more states and generalizes further."""
        states = _merge(
            _build_prefix_tree(examples), math.sqrt(math.log(2 / significance) / 2)
        )
        global_counts = Counter(dict.fromkeys(_CLASS_OF, _UNSEEN_COUNT))
        for state in states:
            global_counts.update(state.emitted)
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        return cls(
            [
                _build_transitions(state, global_counts, state_ids)
                for state in [*states, _State()]
            ]
        )

    def log_likelihood(self, text: str) -> float:
        total, transitions = 0.0, self.steps[0]
        for symbol in text:
            log_probability, state = transitions.get(symbol) or transitions[_OTHER]
            total = total + log_probability
            transitions = self.steps[state]
        return total + transitions[_END][0]


@dataclass(eq=False)
class _State:
    emitted: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


def _count_by_class(symbol_counts: Counter) -> Counter:
    class_counts = Counter()
    for symbol, count in symbol_counts.items():
        class_counts[_CLASS_OF[symbol]] += count
    return class_counts


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in (char if char in _CLASS_OF else _OTHER for char in example):
            state.emitted[symbol] += 1
            if _CLASS_OF[symbol] not in state.children:
                state.children[_CLASS_OF[symbol]] = _State()
            state = state.children[_CLASS_OF[symbol]]
        state.emitted[_END] += 1
    return root


def _merge(root: _State, tolerance: float) -> list[_State]:
    """Merge each frontier subtree, most frequent first, into a compatible state, or retain its root as a new state."""
    retained = {root: None}
    while frontier := [
        (state, label)
        for state in retained
        for label, child in state.children.items()
        if child not in retained
    ]:
        parent, label = max(
            frontier, key=lambda edge: edge[0].children[edge[1]].emitted.total()
        )
        subtree = parent.children[label]
        merge_target = next(
            (state for state in retained if _are_compatible(state, subtree, tolerance)),
            None,
        )
        if merge_target is None:
            retained[subtree] = None
        else:
            parent.children[label] = merge_target
            _merge_subtree(merge_target, subtree)
    return list(retained)


def _are_compatible(state: _State, subtree: _State, tolerance: float) -> bool:
    pairs = [(state, subtree)]
    while pairs:
        left, right = pairs.pop()
        n_left, n_right = left.emitted.total(), right.emitted.total()
        bound = tolerance * (n_left**-0.5 + n_right**-0.5)
        if bound >= 1:
            continue
        left_counts, right_counts = _count_by_class(left.emitted), _count_by_class(
            right.emitted
        )
        if any(
            abs(left_counts[c] / n_left - right_counts[c] / n_right) > bound
            for c in left_counts.keys() | right_counts.keys()
        ):
            return False
        pairs += [
            (left.children[label], child)
            for label, child in right.children.items()
            if label in left.children
        ]
    return True


def _merge_subtree(state: _State, subtree: _State) -> None:
    pairs = [(state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.emitted.update(source.emitted)
        for label, child in source.children.items():
            if target.children.setdefault(label, child) is not child:
                pairs.append((target.children[label], child))


def _build_transitions(
    state: _State, global_counts: Counter, state_ids: dict[_State, int]
) -> dict[str, tuple[float, int]]:
    """Build a state's transitions, smoothing class and within-class probabilities towards the global distribution."""
    class_counts = _count_by_class(state.emitted)
    global_class_counts = _count_by_class(global_counts)
    distinct_counts = _count_by_class(Counter(state.emitted.keys()))
    transitions = {}
    for symbol, label in _CLASS_OF.items():
        p_class = (
            class_counts[label]
            + global_class_counts[label] / global_class_counts.total()
        ) / (class_counts.total() + 1)
        prior = max(distinct_counts[label], 1)
        p_within_class = (
            state.emitted[symbol]
            + prior * global_counts[symbol] / global_class_counts[label]
        ) / (class_counts[label] + prior)
        transitions[symbol] = math.log(p_class * p_within_class), state_ids.get(
            state.children.get(label), len(state_ids)
        )
    return transitions
