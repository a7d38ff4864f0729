"""Probabilistic automata over credential characters, learned by state merging.

Implements ALERGIA (Carrasco and Oncina, 1994): build a prefix tree of the examples, then merge
states whose suffix distributions do not differ significantly. Transitions are labelled with
character classes, so a few hundred examples are enough. Each state still counts individual
characters, which distinguishes a fixed prefix from a random body.
"""

import math
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, zip_longest

import numpy as np
import pyarrow as pa

from forgepulse.llm.batches import get_utf8_buffer

CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *"+/_-",
)
ALPHABET = "".join(CHAR_CLASSES)
END_SYMBOL = len(ALPHABET)
SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(CHAR_CLASSES) + 1), [*map(len, CHAR_CLASSES), 1]
)
BYTE_TO_SYMBOL = np.array(
    [ALPHABET.find(chr(byte)) % (END_SYMBOL + 1) for byte in range(256)], np.uint8
)
SIGNIFICANCE = 0.05
# Smoothing probability for a character class that a state has never observed.
UNSEEN_SYMBOL_PROB = 1e-4
# Below this many tokens, a per-token loop is faster than vectorized operations.
MIN_VECTORIZED_BATCH = 64


@dataclass(frozen=True)
class Automaton:
    """Log probability and transition tables, indexed by state and symbol. The start state is 0."""

    log_chances: np.ndarray
    successors: np.ndarray

    def log_likelihood(self, tokens: pa.StringArray) -> np.ndarray:
        """Return the log probability of each token, including the end symbol.

        Scoring is vectorized across tokens until fewer than ``MIN_VECTORIZED_BATCH`` remain.
        """
        data, offsets = get_utf8_buffer(tokens)
        symbols = BYTE_TO_SYMBOL[data]
        lengths = np.diff(offsets)
        states = np.zeros(len(tokens), np.int64)
        log_probs = np.zeros(len(tokens))
        active, pos = np.arange(len(tokens)), 0
        while len(active := active[lengths[active] > pos]) >= MIN_VECTORIZED_BATCH:
            transition = states[active], symbols[offsets[active] + pos]
            log_probs[active] += self.log_chances[transition]
            states[active] = self.successors[transition]
            pos += 1
        successors = self.successors.tolist()
        for i in active:
            suffix = symbols[offsets[i] + pos : offsets[i + 1]]
            start_state = int(states[i])
            state_iter = accumulate(
                suffix.tobytes(),
                lambda state, symbol: successors[state][symbol],
                initial=start_state,
            )
            path = np.fromiter(state_iter, np.int32, len(suffix) + 1)
            log_probs[i] += self.log_chances[path[:-1], suffix].sum()
            states[i] = path[-1]
        return log_probs + self.log_chances[states, END_SYMBOL]


@dataclass(eq=False)
class _State:
    counts: np.ndarray = field(default_factory=lambda: np.zeros(END_SYMBOL + 1))
    children: dict[int, "_State"] = field(default_factory=dict)

    def log_chances(self) -> np.ndarray:
        """Return the log probability of each symbol.

        Class probabilities follow the observed frequencies. Within a class, Witten-Bell smoothing
        interpolates with the uniform distribution.
        """
        class_size = np.bincount(SYMBOL_TO_CLASS)[SYMBOL_TO_CLASS]
        class_count = np.bincount(SYMBOL_TO_CLASS, self.counts)[SYMBOL_TO_CLASS]
        n_distinct = np.maximum(np.bincount(SYMBOL_TO_CLASS, self.counts > 0), 1)[
            SYMBOL_TO_CLASS
        ]
        class_prob = (class_count / self.counts.sum() + UNSEEN_SYMBOL_PROB) / (
            1 + UNSEEN_SYMBOL_PROB * (len(CHAR_CLASSES) + 1)
        )
        return np.log(
            class_prob
            * (self.counts + n_distinct / class_size)
            / (class_count + n_distinct)
        )


def infer_automaton(
    examples: Iterable[str],
    significance: float = SIGNIFICANCE,
    tails: Iterable[Sequence[int]] = (),
) -> Automaton:
    """Learn an automaton from one or more example strings over ``ALPHABET``.

    For a truncated example, the matching entry in ``tails`` holds the character counts of the
    remainder. These are modelled as self-loops on a single state, so the prefix tree does not
    grow with the length of the examples.
    """
    states = [_build_prefix_tree(examples, tails)]
    while frontier := [
        (child, state, edge)
        for state in states
        for edge, child in state.children.items()
        if child not in states
    ]:
        child, state, edge = max(frontier, key=lambda entry: entry[0].counts.sum())
        if compatible := [
            other for other in states if _are_compatible(other, child, significance)
        ]:
            state.children[edge] = max(
                compatible, key=lambda other: child.counts @ other.log_chances()
            )
            _merge_subtree(child, into=state.children[edge])
        else:
            states.append(child)
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    successors = [
        [state_ids[state.children.get(edge, state)] for edge in SYMBOL_TO_CLASS]
        for state in states
    ]
    return Automaton(
        np.array([state.log_chances() for state in states]), np.array(successors)
    )


def _build_prefix_tree(
    examples: Iterable[str], tails: Iterable[Sequence[int]]
) -> _State:
    root = _State()
    for example, tail in zip_longest(examples, tails, fillvalue=0):
        state = root
        for symbol in map(ALPHABET.index, example):
            state.counts[symbol] += 1
            if (edge := int(SYMBOL_TO_CLASS[symbol])) not in state.children:
                state.children[edge] = _State()
            state = state.children[edge]
        state.counts[:END_SYMBOL] += tail
        state.counts[END_SYMBOL] += 1
    return root


def _are_compatible(state: _State, subtree: _State, significance: float) -> bool:
    """Return whether two states and their successors agree within the Hoeffding bound."""
    margin = math.sqrt(math.log(2 / significance) / 2)
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        n_left = left.counts.sum()
        n_right = right.counts.sum()
        bound = margin * (n_left**-0.5 + n_right**-0.5)
        if np.abs(left.counts / n_left - right.counts / n_right).max() > bound:
            return False
        # Prune once the test cannot fail: deeper states in the subtree have even fewer examples.
        if margin * n_right**-0.5 < 1:
            shared_edges = left.children.keys() & right.children.keys()
            stack += [
                (left.children[edge], right.children[edge]) for edge in shared_edges
            ]
    return True


def _merge_subtree(subtree: _State, into: _State) -> None:
    stack = [(into, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts += source.counts
        for edge, child in source.children.items():
            if edge in target.children:
                stack.append((target.children[edge], child))
            else:
                target.children[edge] = child


def count_bigrams(tokens: pa.StringArray) -> np.ndarray:
    """Count symbol bigrams, with ``END_SYMBOL`` marking both the start and end of each token."""
    data, offsets = get_utf8_buffer(tokens)
    symbols = np.insert(BYTE_TO_SYMBOL[data], offsets, END_SYMBOL).astype(np.int64)
    return np.bincount(
        symbols[:-1] * (END_SYMBOL + 1) + symbols[1:], minlength=(END_SYMBOL + 1) ** 2
    )


def build_bigram_automaton(counts: np.ndarray) -> Automaton:
    """Build an automaton whose state is the previous symbol, pooling case-swapped bigram counts."""
    counts = counts.reshape(END_SYMBOL + 1, END_SYMBOL + 1)
    case_swapped = [*map(ALPHABET.index, ALPHABET.swapcase()), END_SYMBOL]
    counts = np.roll(
        counts + counts[np.ix_(case_swapped, case_swapped)] + 0.1, 1, axis=0
    )
    successors = np.tile(
        (np.arange(END_SYMBOL + 1) + 1) % (END_SYMBOL + 1), (END_SYMBOL + 1, 1)
    )
    return Automaton(np.log(counts / counts.sum(axis=1, keepdims=True)), successors)
