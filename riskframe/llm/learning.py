"""What the models have in common: features of words and steps down a gradient."""

from __future__ import annotations

import numpy as np

from riskframe.llm.batches import mix


def character_grams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: tuple[int, ...], slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the character n-grams of each word, and where each word's slots begin.

    Words are framed by a mark on either side, so that n-grams tell beginnings and
    ends. Every word has n-grams if one of ``lengths`` is 3 or less.
    """
    sizes = ends - starts + 2
    begins = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(begins[-1]) - np.repeat(begins[:-1], sizes) - 1
    inner = (at >= 0) & (at < np.repeat(sizes - 2, sizes))
    framed = np.zeros(begins[-1] + max(lengths), np.uint64)
    framed[: begins[-1]][inner] = data[(np.repeat(starts, sizes) + at)[inner]]
    grams, owners = [], []
    packed = np.zeros(begins[-1], np.uint64)
    room = np.repeat(sizes, sizes) - at - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for i in range(max(lengths)):
        packed = (packed << np.uint64(8)) | framed[i : i + begins[-1]]
        if i + 1 in lengths:
            whole = room >= i + 1
            grams.append(mix(packed[whole] * np.uint64(8) + np.uint64(i)) % np.uint64(slots))
            owners.append(owner[whole])
    order = np.argsort(np.concatenate(owners), kind="stable")
    counts = np.bincount(np.concatenate(owners), minlength=len(sizes))
    return np.concatenate(grams)[order].astype(np.int64), np.concatenate([[0], np.cumsum(counts)[:-1]])


def sum_rows(slots: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``slots`` and, for each, the sum of its rows of ``values``."""
    order = np.argsort(slots, kind="stable")
    ranked = slots[order]
    begins = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    return ranked[begins], np.add.reduceat(values[order], begins)


class Adam:
    """Adaptive steps down the gradients of a model's weights."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray | tuple[np.ndarray, np.ndarray]]) -> None:
        self.steps += 1
        scale = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            rows, gradient = gradient if isinstance(gradient, tuple) else (slice(None), gradient)
            first = self.first[name][rows] * 0.9 + 0.1 * gradient
            second = self.second[name][rows] * 0.99 + 0.01 * gradient**2
            self.first[name][rows], self.second[name][rows] = first, second
            self.weights[name][rows] -= scale * first / (np.sqrt(second) + 1e-6)
