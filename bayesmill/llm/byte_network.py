"""A byte-level convolutional network in numpy: training and scoring of whole texts.

A filter looks at ``width`` neighbouring bytes and adds up one learned weight per
position and byte value.  The filters slide over the text in steps of ``step``
bytes, so the chunks overlap and cover every byte.  Each filter keeps its largest
response over the whole text, and a logistic layer turns these into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PIECE = 1 << 15  # bytes looked at together, which bounds memory for texts of any length


@dataclass
class ByteNetwork:
    filters: np.ndarray  # (width, 256, filters)
    bias: np.ndarray     # (filters,)
    weights: np.ndarray  # (filters,)
    offset: float
    step: int

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Response of every filter at every chunk of ``data``: shape (chunks, filters)."""
        width, step = len(self.filters), self.step
        chunks = max(0, -(-(len(data) - width) // step)) + 1
        padded = np.zeros((chunks - 1) * step + width, np.uint8)
        padded[:len(data)] = data
        last = (chunks - 1) * step + 1
        total = self.filters[0].take(padded[:last:step], axis=0)
        for k in range(1, width):
            total += self.filters[k].take(padded[k:k + last:step], axis=0)
        return total

    def strongest(self, text: bytes) -> np.ndarray:
        """Largest response of every filter over the whole text."""
        data = np.frombuffer(text, np.uint8)
        overlap = len(self.filters) - self.step
        starts = range(0, max(1, len(data) - overlap), PIECE)
        return np.max([self.responses(data[i:i + PIECE + overlap]).max(axis=0) for i in starts], axis=0)

    def probability(self, strongest: np.ndarray) -> np.ndarray:
        hidden = np.maximum(strongest + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.weights + self.offset, -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return self.probability(np.stack([self.strongest(t) for t in texts]).astype(np.float64))


def train(texts: list[bytes], labels: np.ndarray, filters: int = 16, width: int = 8, step: int = 2,
          epochs: int = 12, rate: float = 0.01, batch: int = 32, seed: int = 7) -> ByteNetwork:
    """Fit a network to texts with labels 0 and 1 by Adam on the logistic loss.

    Only the chunk with a filter's largest response passes a gradient back to that
    filter.  Without texts the network answers one half for everything.
    """
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.1, (width, 256, filters)).astype(np.float32), np.zeros(filters),
                      rng.normal(0, 0.3, filters), 0.0, step)
    if not len(texts):
        return ByteNetwork(net.filters, net.bias, net.weights * 0, 0.0, step)
    params = [net.filters, net.bias, net.weights, np.zeros(1)]
    first, second, t = [np.zeros(p.shape) for p in params], [np.zeros(p.shape) for p in params], 0
    data = [np.frombuffer(x, np.uint8) for x in texts]
    reach, each = np.arange(width)[:, None], np.arange(filters)
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), batch):
            grads = [np.zeros(p.shape) for p in params]
            rows = order[at:at + batch]
            for i in rows:
                out = net.responses(data[i])
                where = out.argmax(axis=0)
                hidden = np.maximum(out[where, each] + net.bias, 0)
                error = 1 / (1 + np.exp(-np.clip(hidden @ net.weights + params[3][0], -30, 30))) - labels[i]
                back = error * net.weights * (hidden > 0) / len(rows)
                position = where * step + reach
                seen = np.where(position < len(data[i]), data[i].take(position, mode="clip") if len(data[i]) else 0, 0)
                np.add.at(grads[0], (reach, seen, each), back)
                grads[1] += back
                grads[2] += error * hidden / len(rows)
                grads[3] += error / len(rows)
            t += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)).astype(p.dtype)
    net.offset = float(params[3][0])
    return net
