"""A weighted automaton with failure arcs, the standard representation of a backoff n-gram model."""

from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

ROOT_STATE = 0

_LANE_TOKENS = 128


class Arcs(NamedTuple):
    """Transitions from ``source`` to ``target`` on ``label``, with log-probability ``weight``."""

    source: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    target: np.ndarray


class BackoffAutomaton(NamedTuple):
    """A backoff automaton whose states are histories of at most ``memory`` tokens.

    A state with no arc for a label backs off to ``failure[state]``, its history minus the oldest
    token. This adds ``failure_weight[state]`` and does not consume the label. The root state has
    an arc for every label.
    """

    arcs: Arcs
    failure: np.ndarray
    failure_weight: np.ndarray
    memory: int

    def traverse(self, labels: np.ndarray, boundary: int) -> np.ndarray:
        """Return the log-probability of each label, reading left to right after ``boundary``.

        The sequence is split into lanes that are processed in lockstep. Each lane first reads the
        preceding ``memory`` labels, so it starts in exactly the state where the previous lane ends.
        """
        arc_lookup = pd.Index(self.arcs.source << 32 | self.arcs.label)
        padding = self.memory, -len(labels) % _LANE_TOKENS
        padded = np.pad(labels, padding, constant_values=boundary)
        lanes = sliding_window_view(padded, self.memory + _LANE_TOKENS)[::_LANE_TOKENS]
        state = np.full(len(lanes), ROOT_STATE)
        weights = np.zeros(lanes.T.shape)
        for label, weight in zip(lanes.T, weights):
            pending = np.arange(len(lanes))
            while len(pending):
                arc = arc_lookup.get_indexer(state[pending] << 32 | label[pending])
                matched = pending[arc >= 0]
                pending = pending[arc < 0]
                arc = arc[arc >= 0]
                weight[matched] += self.arcs.weight[arc]
                state[matched] = self.arcs.target[arc]
                weight[pending] += self.failure_weight[state[pending]]
                state[pending] = self.failure[state[pending]]
        return weights[self.memory :].T.ravel()[: len(labels)]
