"""A linear-chain conditional random field with two states over many texts at once.

All texts lie in one long chain. The first token of a text takes nothing from the token before
it, so the marginals are those of separate chains. The chain is cut into lanes that are worked
through side by side, one token of every lane per step: first the product of each lane's
transitions, then, with what enters each lane known, the messages themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Chain:
    """Scores of starting in a state and of passing from one (row) to another (column)."""

    start: np.ndarray = field(default_factory=lambda: np.zeros(2))
    step: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def marginals(self, emission: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of state 1 at each token, and of each pair of states between a token
        and the one before it (2 x 2 x tokens; without meaning at a text's first token).

        ``emission`` scores state 1 against state 0; ``first`` marks the first token of texts.
        """
        n = len(emission)
        lanes = max(1, int(np.sqrt(n)))
        length = -(-n // lanes)
        pad = lanes * length - n
        weight = np.exp(np.clip(np.pad(emission, (0, pad)), -30, 30)).reshape(lanes, length).T
        begins = np.pad(first, (0, pad), constant_values=True).reshape(lanes, length).T
        start, step = np.exp(self.start), np.exp(self.step)
        # transition[i][j] of every token, laid out step by lane
        transition = np.empty((length, 2, 2, lanes))
        for i in range(2):
            for j in range(2):
                transition[:, i, j] = np.where(begins, start[j], step[i, j]) * (weight if j else 1.0)

        whole = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, lanes))
        for t in range(length):
            whole = np.einsum("ijl,jkl->ikl", whole, transition[t])
            whole = whole / whole.sum(axis=(0, 1))
        entering, leaving = np.empty((2, lanes)), np.empty((2, lanes))
        message = np.full(2, 0.5)
        for lane in range(lanes):
            entering[:, lane] = message
            message = message @ whole[:, :, lane]
            message /= message.sum()
        message = np.full(2, 0.5)
        for lane in reversed(range(lanes)):
            leaving[:, lane] = message
            message = whole[:, :, lane] @ message
            message /= message.sum()

        before = np.empty((length, 2, lanes))
        after = np.empty((length, 2, lanes))
        message = entering
        for t in range(length):
            before[t] = message
            message = message[0] * transition[t, 0] + message[1] * transition[t, 1]
            message = message / (message[0] + message[1])
        message = leaving
        for t in reversed(range(length)):
            after[t] = message
            message = transition[t, :, 0] * message[0] + transition[t, :, 1] * message[1]
            message = message / (message[0] + message[1])
        pairs = before[:, :, None] * transition * after[:, None]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        pairs = pairs.transpose(1, 2, 3, 0).reshape(2, 2, -1)[:, :, :n]
        return pairs[:, 1].sum(axis=0), pairs
