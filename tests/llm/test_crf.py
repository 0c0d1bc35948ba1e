"""The conditional random field against sums over all tag sequences."""

from itertools import product

import numpy as np
import pytest

from quarry.llm.crf import gradients, viterbi


def sequence_score(tags, scores, moves):
    return sum(scores[t, tag] + moves[before, tag] for t, (before, tag) in enumerate(zip((0, *tags), tags)))


def plain_loss(scores, lengths, tags, moves):
    """Mean negative log-likelihood of the given tags among all sequences of their length."""
    loss = 0.0
    for own, length, right in zip(scores, lengths, tags):
        every = [sequence_score(t, own, moves) for t in product(range(len(moves)), repeat=length)]
        loss += np.log(np.exp(every).sum()) - sequence_score(tuple(right[:length]), own, moves)
    return loss / len(scores)


@pytest.mark.parametrize("length", [1, 2, 5])
def test_best_sequence(length):
    rng = np.random.default_rng(length)
    for _ in range(50):
        scores, moves = rng.normal(size=(length, 3)), rng.normal(size=(3, 3))
        best = max(product(range(3), repeat=length), key=lambda t: sequence_score(t, scores, moves))
        assert tuple(viterbi(scores, moves)) == best


def test_gradients():
    rng = np.random.default_rng(9)
    lengths = np.array([4, 1, 3])
    scores, moves, tags = rng.normal(size=(3, 4, 3)), rng.normal(size=(3, 3)), rng.integers(0, 3, (3, 4))
    by_score, by_move = gradients(scores, lengths, tags, moves)
    for values, got in ((scores, by_score), (moves, by_move)):
        for place in np.ndindex(values.shape):
            kept, losses = values[place], []
            for step in (1e-5, -1e-5):
                values[place] = kept + step
                losses.append(plain_loss(scores, lengths, tags, moves))
            values[place] = kept
            assert got[place] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6)
