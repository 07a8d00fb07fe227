"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Windows are arrays of symbols, one row per window. Training maximises the CRF
likelihood of labelled windows with Adam; decoding is Viterbi over all windows at once.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Parameters: per direction, symbol and recurrent weights; then output and transitions."""

    def __init__(self, symbols: int, labels: int, hidden: int = 16, seed: int = 1):
        draw = np.random.default_rng(seed)
        small = lambda *shape: (draw.normal(size=shape) * 0.2).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": small(2 * hidden, labels), "bias": np.zeros(labels, np.float32),
                        "moves": np.zeros((labels, labels), np.float32)}
        for way in ("ahead", "back"):
            self.weights[way + "_in"] = small(symbols, 4 * hidden)
            self.weights[way + "_in"][:, hidden:2 * hidden] += 1  # remember at first
            self.weights[way + "_state"] = small(hidden, 4 * hidden)

    def _run(self, x: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """Hidden states (time, window, hidden) of one direction."""
        n, k = x.shape[1], self.hidden
        inputs, state = self.weights[way + "_in"], self.weights[way + "_state"]
        h, c = np.zeros((n, k), np.float32), np.zeros((n, k), np.float32)
        out = np.empty((len(x), n, k), np.float32)
        for t in range(len(x)) if way == "ahead" else reversed(range(len(x))):
            z = inputs[x[t]] + h @ state
            gates, new = _sigmoid(z[:, :3 * k]), np.tanh(z[:, 3 * k:])
            before = h, c
            c = gates[:, k:2 * k] * c + gates[:, :k] * new
            squashed = np.tanh(c)
            h = out[t] = gates[:, 2 * k:] * squashed
            if trace is not None:
                trace.append((t, before, gates, new, squashed))
        return out

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Label scores (time, window, label)."""
        x = windows.T
        both = np.concatenate([self._run(x, "ahead"), self._run(x, "back")], 2)
        return both @ self.weights["out"] + self.weights["bias"]

    def decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best label path of each window, and the probability of each of its labels."""
        scores, moves = self.emissions(windows), self.weights["moves"]
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + moves
            came[t] = ways.argmax(1)
            best = ways.max(1) + scores[t]
        path, rows = np.empty(scores.shape[:2], np.int8), np.arange(scores.shape[1])
        path[-1] = best.argmax(1)
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = came[t, rows, path[t]]
        ahead, back, whole = self._passes(scores)
        chosen = np.take_along_axis(ahead + back, path[:, :, None].astype(np.int64), 2)[:, :, 0]
        return path.T, np.exp(chosen - whole).T

    def _passes(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log sums over all paths up to each label, after it, and in whole."""
        ahead, back, moves = np.empty_like(scores), np.zeros_like(scores), self.weights["moves"]
        ahead[0] = scores[0]
        for t in range(1, len(scores)):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(len(scores) - 2, -1, -1):
            back[t] = _log_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        return ahead, back, _log_sum(ahead[-1], 1)

    def _crf(self, scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Gradients of the negative log likelihood, by scores and by transitions, and the loss."""
        steps, n, _ = scores.shape
        moves, rows = self.weights["moves"], np.arange(n)
        ahead, back, whole = self._passes(scores)
        by_score = np.exp(ahead + back - whole[None, :, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - whole[None, :, None, None])
        by_move = pairs.sum((0, 1))
        np.subtract.at(by_move, (labels[:-1], labels[1:]), 1)
        taken = moves[labels[:-1], labels[1:]].sum()
        for t in range(steps):
            taken += scores[t, rows, labels[t]].sum()
            by_score[t, rows, labels[t]] -= 1
        return by_score / n, by_move / n, float(whole.sum() - taken) / n

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        x, k, traces = windows.T, self.hidden, {"ahead": [], "back": []}
        both = np.concatenate([self._run(x, way, trace) for way, trace in traces.items()], 2)
        by_score, by_move, loss = self._crf(both @ self.weights["out"] + self.weights["bias"], labels.T)
        out = {"out": np.einsum("tnh,tnl->hl", both, by_score), "bias": by_score.sum((0, 1)), "moves": by_move}
        by_hidden = by_score @ self.weights["out"].T
        symbols = np.arange(len(self.weights["ahead_in"]))[:, None]
        for i, (way, trace) in enumerate(traces.items()):
            state = self.weights[way + "_state"]
            by_in, by_state = np.zeros_like(self.weights[way + "_in"]), np.zeros_like(state)
            dh, dc = np.zeros((x.shape[1], k), np.float32), np.zeros((x.shape[1], k), np.float32)
            for t, (h, c), gates, new, squashed in reversed(trace):
                dh = dh + by_hidden[t][:, i * k:(i + 1) * k]
                dc = dc + dh * gates[:, 2 * k:] * (1 - squashed ** 2)
                to_gates = np.concatenate([dc * new, dc * c, dh * squashed], 1) * gates * (1 - gates)
                dz = np.concatenate([to_gates, dc * gates[:, :k] * (1 - new ** 2)], 1)
                by_in += (x[t] == symbols).astype(np.float32) @ dz
                by_state += h.T @ dz
                dh, dc = dz @ state.T, dc * gates[:, k:2 * k]
            out |= {way + "_in": by_in, way + "_state": by_state}
        return out, loss

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int, batch: int = 32, rate: float = 0.03) -> float:
        """Run ``rounds`` steps of Adam over shuffled batches; returns the last losses' mean."""
        draw, losses = np.random.default_rng(2), []
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, rounds + 1):
            rows = draw.integers(0, len(windows), batch)
            found, loss = self.gradients(windows[rows], labels[rows])
            losses.append(loss)
            pace = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
            for k, g in found.items():
                g = np.clip(g, -1, 1)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] = (self.weights[k] - pace * (first[k] / (1 - 0.9 ** step))
                                   / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return float(np.mean(losses[-10:]))
