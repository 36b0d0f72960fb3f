"""A small gated recurrent network that predicts the next class in sequences of word classes.

The output is factored: classes that follow each other form a group, and the chance
of a class is that of its group times that of the class within it. So each step takes
two small softmaxes instead of a large one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

HIDDEN = 32
GROUP = 32  # classes in a group
STREAMS = 128  # sequences trained side by side
TRAIN_WINDOW = 16  # steps that errors are carried back
SCORE_WINDOW = 64  # steps scored at once
STEP = 0.01
END = 0  # class of the end of a sequence, and what stands before its start


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function of ``x``, which it overwrites."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class GatedNetwork:
    """Gated recurrent units over the class before, and a factored softmax over the next class."""

    def __init__(self, class_counts: Sequence[float], seed: int = 0):
        """Starts out predicting every class by its share of ``class_counts``."""
        chance = np.random.default_rng(seed)
        n = len(class_counts)

        def small(*shape: int) -> np.ndarray:
            return chance.normal(0, 0.1, shape).astype(np.float32)

        shares = (np.asarray(class_counts, dtype=float) + 0.1) / (np.sum(class_counts) + 0.1 * n)
        groups = np.add.reduceat(shares, np.arange(0, n, GROUP))
        # Input and recurrent weights of the update gate, the reset gate and the new state; then the output: groups, classes.
        self.parts = [
            small(n, 3 * HIDDEN), small(HIDDEN, 3 * HIDDEN),
            small(HIDDEN, len(groups)), np.log(groups).astype(np.float32), small(HIDDEN, n), np.log(shares).astype(np.float32),
        ]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts])

    def with_weights(self, flat: np.ndarray) -> GatedNetwork:
        copy = object.__new__(GatedNetwork)
        ends = np.cumsum([p.size for p in self.parts])
        copy.parts = [x.reshape(p.shape).astype(np.float32) for x, p in zip(np.split(flat, ends[:-1]), self.parts)]
        return copy

    def _advance(self, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """(new state, update gate, reset gate, proposed state, its recurrent part) after one more class."""
        inputs, recurrent = self.parts[0][before], state @ self.parts[1]
        gates = _sigmoid(inputs[:, : 2 * HIDDEN] + recurrent[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        own = recurrent[:, 2 * HIDDEN :]
        proposed = np.tanh(inputs[:, 2 * HIDDEN :] + reset * own)
        return proposed + keep * (state - proposed), keep, reset, proposed, own

    @staticmethod
    def _by_group(classes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Each group among the classes, with its columns and the places of its classes."""
        groups = classes // GROUP
        order = np.argsort(groups, kind="stable")
        present, first = np.unique(groups[order], return_index=True)
        for group, places in zip(present.tolist(), np.split(order, first[1:])):
            yield slice(group * GROUP, (group + 1) * GROUP), places

    def _log_chances(self, states: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural log-probability of each class after its state."""

        def chances(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
            scores -= scores.max(axis=0)
            own = scores[chosen, np.arange(len(chosen))]
            return own - np.log(np.exp(scores, out=scores).sum(axis=0))

        _, _, to_group, group_bias, to_class, class_bias = self.parts
        # One column per state, as sums along long rows are faster.
        likely = chances(to_group.T @ states.T + group_bias[:, None], classes // GROUP).astype(float)
        for columns, places in self._by_group(classes):
            scores = to_class[:, columns].T @ states[places].T + class_bias[columns, None]
            likely[places] += chances(scores, classes[places] % GROUP)
        return likely

    def _output_slopes(self, states: np.ndarray, classes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Mean slopes of the loss by the four output parts, and by the states."""

        def errors(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
            scores -= scores.max(axis=0)
            np.exp(scores, out=scores)
            scores /= scores.sum(axis=0) * len(states)
            scores[chosen, np.arange(len(chosen))] -= 1 / len(states)
            return scores

        _, _, to_group, group_bias, to_class, class_bias = self.parts
        error = errors(to_group.T @ states.T + group_bias[:, None], classes // GROUP)
        slopes = [(error @ states).T, error.sum(axis=1), np.zeros_like(to_class), np.zeros_like(class_bias)]
        by_state = error.T @ to_group.T
        for columns, places in self._by_group(classes):
            own = states[places]
            error = errors(to_class[:, columns].T @ own.T + class_bias[columns, None], classes[places] % GROUP)
            slopes[2][:, columns] = (error @ own).T
            slopes[3][columns] = error.sum(axis=1)
            by_state[places] += error.T @ to_class[:, columns].T
        return slopes, by_state

    def log_likelihoods(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole sequence of classes.

        Windows of steps are scored at once, and the state is carried from each
        to the next, so a sequence of any length is one sequence.
        """
        lengths = np.array([len(s) for s in sequences])
        order = np.argsort(-lengths, kind="stable")
        total = np.zeros(len(sequences))
        state = np.zeros((len(sequences), HIDDEN), dtype=np.float32)
        before = np.full(len(sequences), END)
        for start in range(0, lengths.max(initial=0), SCORE_WINDOW):
            n = len(state) if start == 0 else int((lengths > start).sum())
            steps = min(SCORE_WINDOW, lengths[order[0]] - start)
            classes = np.full((steps, n), -1)
            for column, i in enumerate(order[:n]):
                piece = sequences[i][start : start + steps]
                classes[: len(piece), column] = piece
            states, columns = [], []
            for row in classes:
                n = int((row >= 0).sum())  # longer sequences stand first
                state = self._advance(before[:n], state[:n])[0]
                before = row[:n]
                states.append(state)
                columns.append(np.arange(n))
            likely = self._log_chances(np.concatenate(states), classes[classes >= 0])
            total += np.bincount(np.concatenate(columns), likely, len(total))
        result = np.empty_like(total)
        result[order] = total
        return result

    def train(self, sequences: Sequence[np.ndarray]) -> None:
        """One pass of truncated backpropagation over the sequences, with Adam steps."""
        joined = np.concatenate(sequences)
        length = -(-len(joined) // STREAMS)
        padded = np.full(length * STREAMS, -1)
        padded[: len(joined)] = joined
        after = padded.reshape(STREAMS, length).T
        before = np.r_[END, padded[:-1]].reshape(STREAMS, length).T
        state = np.zeros((STREAMS, HIDDEN), dtype=np.float32)
        mean, square = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts]
        for i, start in enumerate(range(0, length, TRAIN_WINDOW), 1):
            slopes, state = self._slopes(before[start : start + TRAIN_WINDOW], after[start : start + TRAIN_WINDOW], state)
            for part, slope, m, s in zip(self.parts, slopes, mean, square):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                part -= STEP * (m / (1 - 0.9**i)) / (np.sqrt(s / (1 - 0.99**i)) + 1e-6)

    def _slopes(self, before: np.ndarray, after: np.ndarray, state: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Mean slopes of the loss over one window, and the state after it."""
        steps = []
        kept = (before != END)[:, :, None].astype(state.dtype)  # each sequence starts from nothing
        for classes, goes_on in zip(before, kept):
            old = state * goes_on
            steps.append((old, *self._advance(classes, old)))
            state = steps[-1][1]
        old, states, keep, reset, proposed, own = map(np.stack, zip(*steps))
        states = states.reshape(-1, HIDDEN)
        after = after.ravel()
        there = after >= 0
        slopes = [np.zeros_like(p) for p in self.parts[:2]]
        from_output = np.zeros_like(states)
        output, from_output[there] = self._output_slopes(states[there], after[there])
        slopes += output
        from_output = from_output.reshape(len(steps), -1, HIDDEN)
        # What the slope by a state is multiplied with on its way to the new state and to both gates.
        to_gate = (old - proposed) * keep * (1 - keep)
        to_new = (1 - keep) * (1 - proposed**2)
        to_own = to_new * reset
        to_reset = to_own * own * (1 - reset)
        recurrent = np.empty((*before.shape, 3 * HIDDEN), dtype=states.dtype)
        paths = recurrent.reshape(*before.shape, 3, HIDDEN)
        factors = np.stack([to_gate, to_reset, to_own], axis=2)
        weights = np.ascontiguousarray(self.parts[1].T)
        backs, back = from_output, np.zeros_like(state)
        for t in range(len(steps) - 1, -1, -1):
            backs[t] += back
            np.multiply(backs[t][:, None], factors[t], out=paths[t])
            back = recurrent[t] @ weights
            back += backs[t] * keep[t]
            back *= kept[t]
        slopes[1] = old.reshape(-1, HIDDEN).T @ recurrent.reshape(-1, 3 * HIDDEN)
        inputs = recurrent  # they differ in the new state alone
        inputs[:, :, 2 * HIDDEN :] = backs * to_new
        order = np.argsort(before, axis=None, kind="stable")
        classes, first = np.unique(before.ravel()[order], return_index=True)
        slopes[0][classes] = np.add.reduceat(inputs.reshape(-1, 3 * HIDDEN)[order], first)
        return slopes, state
