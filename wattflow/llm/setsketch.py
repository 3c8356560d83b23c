"""SetSketch registers of sets of hashes.

Every element of a set sends out arrivals at random times, each to a random
register; a register holds the first arrival it gets, on a logarithmic scale
and truncated to 16 bits.  Element times depend on the element alone, so the
sketch of a union is the maximum of the sketches, equal sets have equal
sketches, and two registers are equal about as often as the sets overlap.
"""

from __future__ import annotations

import numpy as np

from wattflow.llm.words import mix

REGISTERS = 128
LOG_BASE = np.log(1.001)
#: Register value of an arrival at time 1; earlier arrivals give larger values.
OFFSET = 20_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def sketch_sets(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers of several sets that lie one after another; bounds as in offsets. An empty set gives zeros."""
    sets = len(bounds) - 1
    sizes = np.diff(bounds)
    first = np.full(sets * REGISTERS, np.inf)
    owner = np.repeat(np.arange(sets), sizes)
    # By this time all registers of a set have an arrival, but for about one set in a million.
    limit = (np.log(REGISTERS) + 14) / np.maximum(sizes, 1)
    state, time = mix(elements ^ _STEP), np.zeros(len(elements))
    begun = np.zeros(sets, bool)
    begun[sizes == 0] = True
    while len(state):
        state = state + _STEP
        drawn = mix(state)
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / REGISTERS
        live = time <= limit[owner]
        state, time, owner, drawn = state[live], time[live], owner[live], drawn[live]
        np.minimum.at(first, owner * REGISTERS + (mix(drawn) & np.uint64(REGISTERS - 1)).astype(np.int64), time)
    first = first.reshape(sets, REGISTERS)
    late = np.flatnonzero(np.isinf(first).any(axis=1) & (sizes > 0))
    for i in late:  # go on until every register has one
        own = elements[bounds[i]: bounds[i + 1]]
        state, time = mix(own ^ _STEP), np.zeros(len(own))
        row = np.full(REGISTERS, np.inf)
        while np.isinf(row).any() or time.min() <= row.max():
            state = state + _STEP
            drawn = mix(state)
            time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / REGISTERS
            np.minimum.at(row, (mix(drawn) & np.uint64(REGISTERS - 1)).astype(np.int64), time)
        first[i] = row
    values = np.clip(np.floor(OFFSET - np.log(first) / LOG_BASE), 1, 65535)
    values[sizes == 0] = 0
    return values.astype(np.uint16)


def may_reach(similarity: float, own: np.ndarray, own_size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of a set to each of others is at least the given one.

    With both sizes known, registers of the first set are larger, smaller or
    equal with probabilities that are linear in the similarity.  Their joint
    log-likelihood is concave, so its slope at the given value tells on which
    side the maximum lies.
    """
    larger = (own > others).sum(axis=1)
    smaller = (own < others).sum(axis=1)
    equal = REGISTERS - larger - smaller
    share = own_size / (own_size + sizes)
    rest = 1 - share
    only_own, only_other = share - rest * similarity, rest - share * similarity
    possible = (only_own > 0) & (only_other > 0)  # else their sizes alone differ too much
    with np.errstate(divide="ignore", invalid="ignore"):
        slope = equal / similarity - rest * larger / only_own - share * smaller / only_other
    return possible & (slope >= 0)
