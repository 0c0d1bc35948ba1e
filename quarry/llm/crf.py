"""Linear-chain conditional random fields over batches of padded sequences, in numpy."""

from __future__ import annotations

import numpy as np


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def gradients(scores: np.ndarray, lengths: np.ndarray, tags: np.ndarray,
              moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the negative log-likelihood by tag scores (n, time, tags) and by moves.

    Every sequence starts from tag 0, outside.
    """
    n, time, size = scores.shape
    on = np.arange(time) < lengths[:, None]
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0] + moves[0]
    for t in range(1, time):
        step = _logsum(forward[:, t - 1, :, None] + moves, 1) + scores[:, t]
        forward[:, t] = np.where(on[:, t, None], step, forward[:, t - 1])
    total = _logsum(forward[:, -1], 1)
    for t in range(time - 2, -1, -1):
        step = _logsum(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        backward[:, t] = np.where(on[:, t + 1, None], step, 0)
    chance = np.exp(forward + backward - total[:, None, None]) * on[:, :, None]
    by_score = chance - np.eye(size)[tags] * on[:, :, None]
    by_move = np.zeros_like(moves)
    by_move[0] += chance[:, 0].sum(0)
    np.add.at(by_move[0], tags[:, 0], -1)
    for t in range(1, time):
        joint = forward[:, t - 1, :, None] + moves + (scores[:, t] + backward[:, t])[:, None, :] - total[:, None, None]
        by_move += (np.exp(joint) * on[:, t, None, None]).sum(0)
        np.add.at(by_move, (tags[on[:, t], t - 1], tags[on[:, t], t]), -1)
    return by_score / n, by_move / n


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best tag sequence for one sequence of scores (time, tags), starting outside."""
    back = np.zeros(scores.shape, int)
    best = scores[0] + moves[0]
    for t in range(1, len(scores)):
        step = best[:, None] + moves
        back[t] = step.argmax(0)
        best = step.max(0) + scores[t]
    tags = np.empty(len(scores), int)
    tags[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        tags[t - 1] = back[t, tags[t]]
    return tags


class Adam:
    """Adam steps on a dictionary of weight arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.n = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradient: dict[str, np.ndarray]) -> None:
        self.n += 1
        for k, g in gradient.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            self.weights[k] -= (self.rate * self.mean[k] / (1 - 0.9 ** self.n)
                                / (np.sqrt(self.square[k] / (1 - 0.99 ** self.n)) + 1e-8))
