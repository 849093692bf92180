"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

from riskframe.llm.learning import sum_rows

WORD_SLOTS = 1 << 15
GRAM_SLOTS = 1 << 16
GRAM_SIZES = (3, 4, 5)
WORD_WIDTH = 8
GRAM_WIDTH = 12
UNITS = 8
# Words described at a time.
EMBED_BLOCK = 1 << 15


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Scores windows of words.

    A word's input is a vector for the whole word beside the mean of vectors for its
    character n-grams. Two gated recurrent layers read a window forwards and
    backwards, attention weighs their states, and a logistic unit scores the result.
    """

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        width = WORD_WIDTH + GRAM_WIDTH

        def draw(*shape: int, scale: float) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {
            "words": np.zeros((WORD_SLOTS, WORD_WIDTH), np.float32),
            "grams": draw(GRAM_SLOTS, GRAM_WIDTH, scale=0.1),
            "input": draw(2, width, 3 * UNITS, scale=width**-0.5),
            "bias": np.zeros((2, 3 * UNITS), np.float32),
            "state": draw(2, UNITS, 3 * UNITS, scale=UNITS**-0.5),
            "attention": draw(2 * UNITS, scale=0.1),
            "output": draw(2 * UNITS, scale=0.5),
            "offset": np.zeros(1, np.float32),
        }

    def embed(self, words: np.ndarray, grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The input vectors of distinct words."""
        ends = np.append(begins[1:], len(grams))
        means = np.empty((len(words), GRAM_WIDTH), np.float32)
        for block in (slice(i, i + EMBED_BLOCK) for i in range(0, len(words), EMBED_BLOCK)):
            first, last = begins[block][0], ends[block][-1]
            sums = np.add.reduceat(self.weights["grams"][grams[first:last]], begins[block] - first)
            means[block] = sums / (ends - begins)[block, None]
        return np.concatenate([self.weights["words"][words % np.uint64(WORD_SLOTS)], means], axis=1)

    def states(self, inputs: np.ndarray, windows: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
        """The states of one direction, ``(length, windows, units)``."""
        recurrent, n = self.weights["state"][side], UNITS
        projected = inputs @ self.weights["input"][side] + self.weights["bias"][side]
        length = windows.shape[1]
        out = np.empty((length, len(windows), n), np.float32)
        state = np.zeros((len(windows), n), np.float32)
        for t in range(length) if side == 0 else range(length - 1, -1, -1):
            x = projected[windows[:, t]]
            carried = state @ recurrent
            gates = sigmoid(x[:, : 2 * n] + carried[:, : 2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            fresh = np.tanh(x[:, 2 * n :] + reset * carried[:, 2 * n :])
            if keep is not None:
                keep.append((t, state, update, reset, fresh, carried[:, 2 * n :]))
            state = fresh + update * (state - fresh)
            out[t] = state
        return out

    def pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention weights ``(length, windows)`` and the pooled states."""
        focus = np.where(real.T, states @ self.weights["attention"], np.float32(-1e9))
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        return focus, np.einsum("tn,tnu->nu", focus, states)

    def logits(self, inputs: np.ndarray, windows: np.ndarray, real: np.ndarray) -> np.ndarray:
        states = np.concatenate([self.states(inputs, windows, side) for side in (0, 1)], axis=2)
        return self.pool(states, real)[1] @ self.weights["output"] + self.weights["offset"]

    def gradients(
        self, features: tuple, windows: np.ndarray, real: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray | tuple[np.ndarray, np.ndarray]]:
        """Gradients of the mean logistic loss; ``features`` are ``embed``'s arguments.

        Those of the two tables of vectors are given as rows and their gradients.
        """
        w, n = self.weights, UNITS
        inputs = self.embed(*features)
        kept: tuple[list, list] = ([], [])
        states = np.concatenate([self.states(inputs, windows, side, kept[side]) for side in (0, 1)], axis=2)
        focus, pooled = self.pool(states, real)
        error = (sigmoid(pooled @ w["output"] + w["offset"]) - labels).astype(np.float32) / len(labels)
        out = {"output": error @ pooled, "offset": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["output"]
        to_focus = np.einsum("tnu,nu->tn", states, to_pooled)
        to_focus = focus * (to_focus - (focus * to_focus).sum(axis=0))
        out["attention"] = np.einsum("tn,tnu->u", to_focus, states)
        to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * w["attention"]
        to_inputs = np.zeros_like(inputs)
        for name in ("input", "bias", "state"):
            out[name] = np.zeros_like(w[name])
        for side in (0, 1):
            back = np.zeros((len(windows), n), np.float32)
            to_projected = np.empty((windows.shape[1], len(windows), 3 * n), np.float32)
            for t, before, update, reset, fresh, carried in reversed(kept[side]):
                back = back + to_states[t, :, side * n : (side + 1) * n]
                to_fresh = back * (1 - update) * (1 - fresh**2)
                to_update = back * (before - fresh) * update * (1 - update)
                to_reset = to_fresh * carried * reset * (1 - reset)
                to_carried = np.concatenate([to_update, to_reset, to_fresh * reset], axis=1)
                to_projected[t] = np.concatenate([to_update, to_reset, to_fresh], axis=1)
                out["state"][side] += before.T @ to_carried
                back = back * update + to_carried @ w["state"][side].T
            # Every distinct word stands somewhere in the windows.
            _, of_words = sum_rows(windows.T.ravel(), to_projected.reshape(-1, 3 * n))
            out["input"][side] = inputs.T @ of_words
            out["bias"][side] = of_words.sum(axis=0)
            to_inputs += of_words @ w["input"][side].T
        words, grams, begins = features
        out["words"] = sum_rows(words % np.uint64(WORD_SLOTS), to_inputs[:, :WORD_WIDTH])
        counts = np.diff(np.append(begins, len(grams)))
        out["grams"] = sum_rows(grams, np.repeat(to_inputs[:, WORD_WIDTH:] / counts[:, None], counts, axis=0))
        return out
