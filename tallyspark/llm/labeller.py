"""A bidirectional LSTM that gives every item of a sequence a chance, in numpy.

Sequences lie side by side, padded to the longest; a mask holds the state at zero where a
sequence has no item.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Labeller:
    """Input and recurrent weights of both directions, then one output."""

    WAYS = ("ahead", "back")

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 1):
        draw = np.random.default_rng(seed)
        small = lambda *shape: (draw.normal(size=shape) * 0.15).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": small(2 * hidden), "bias": np.zeros(1, np.float32)}
        for way in self.WAYS:
            self.weights |= {way + "_in": small(inputs, 4 * hidden), way + "_state": small(hidden, 4 * hidden),
                             way + "_bias": np.zeros(4 * hidden, np.float32)}
            self.weights[way + "_bias"][hidden:2 * hidden] = 1  # remember at first

    def inputs(self, items: np.ndarray) -> np.ndarray:
        """What the items (item, feature) add to the gates of both directions."""
        return np.concatenate([items @ self.weights[way + "_in"] + self.weights[way + "_bias"] for way in self.WAYS], -1)

    def _run(self, given: np.ndarray, mask: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        k, state = self.hidden, self.weights[way + "_state"]
        h, c = np.zeros((2, given.shape[1], k), np.float32)
        out = np.empty((*given.shape[:2], k), np.float32)
        for t in range(len(given)) if way == "ahead" else reversed(range(len(given))):
            z = given[t] + h @ state
            gates, new, before = _sigmoid(z[:, :3 * k]), np.tanh(z[:, 3 * k:]), (h, c)
            c = (gates[:, k:2 * k] * c + gates[:, :k] * new) * mask[t]
            squashed = np.tanh(c)
            h = out[t] = gates[:, 2 * k:] * squashed
            if trace is not None:
                trace.append((t, before, gates, new, squashed))
        return out

    def chances(self, given: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Chance of each item, from ``inputs`` laid out as (time, sequence, gate)."""
        halves = np.split(given, 2, 2)
        both = np.concatenate([self._run(half, mask, way) for half, way in zip(halves, self.WAYS, strict=True)], 2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"])

    def gradients(self, items: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Gradients of the mean log loss over items (time, sequence, feature), and the loss."""
        k, traces = self.hidden, {way: [] for way in self.WAYS}
        halves = np.split(self.inputs(items), 2, 2)
        both = np.concatenate([self._run(half, mask, way, traces[way]) for half, way in zip(halves, self.WAYS, strict=True)], 2)
        chance, held = _sigmoid(both @ self.weights["out"] + self.weights["bias"]), mask[:, :, 0]
        wrong = (chance - labels) * held / held.sum()
        loss = -(np.log(np.where(labels == 1, chance, 1 - chance) + 1e-7) * held).sum() / held.sum()
        out = {"out": np.einsum("tn,tnh->h", wrong, both), "bias": wrong.sum(keepdims=True)[0]}
        by_hidden = wrong[:, :, None] * self.weights["out"]
        for i, (way, trace) in enumerate(traces.items()):
            state = self.weights[way + "_state"]
            by_gate, by_state = np.zeros_like(halves[i]), np.zeros_like(state)
            dh, dc = np.zeros((2, items.shape[1], k), np.float32)
            for t, (h, c), gates, new, squashed in reversed(trace):
                dh = dh + by_hidden[t][:, i * k:(i + 1) * k]
                dc = (dc + dh * gates[:, 2 * k:] * (1 - squashed ** 2)) * mask[t]
                to_gates = np.concatenate([dc * new, dc * c, dh * squashed], 1) * gates * (1 - gates)
                by_gate[t] = dz = np.concatenate([to_gates, dc * gates[:, :k] * (1 - new ** 2)], 1)
                by_state += h.T @ dz
                dh, dc = dz @ state.T, dc * gates[:, k:2 * k]
            flat = by_gate.reshape(-1, 4 * k)
            out |= {way + "_in": items.reshape(len(flat), -1).T @ flat, way + "_state": by_state, way + "_bias": flat.sum(0)}
        return out, float(loss)

    def train(self, batches, rate: float = 0.01) -> float:
        """One step of Adam for each batch (items, mask, labels); returns the last losses' mean."""
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        losses = []
        for step, batch in enumerate(batches, 1):
            found, loss = self.gradients(*batch)
            losses.append(loss)
            for k, g in found.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] = (self.weights[k] - rate * (first[k] / (1 - 0.9 ** step))
                                   / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return float(np.mean(losses[-20:]))
