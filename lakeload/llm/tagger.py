"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Reads windows of characters and gives each character a tag. Small enough to train in
seconds on one core and to be sent to every task.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 130  # ASCII codes, 128 for other characters, 129 for padding


def encode(text: str) -> np.ndarray:
    """Symbol of every character of a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.minimum(codes, 128).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class Tagger:
    """Weights of the network: embeddings, both LSTM directions, output and transitions."""

    def __init__(self, tags: int, hidden: int = 20, width: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.hidden = hidden
        self.p = {
            "embed": rng.standard_normal((SYMBOLS, width)).astype(np.float32) * 0.5,
            "into": draw(2, width, 4 * hidden),
            "back": draw(2, hidden, 4 * hidden),
            "bias": np.zeros((2, 1, 4 * hidden), np.float32),
            "out": draw(2 * hidden, tags),
            "out_bias": np.zeros(tags, np.float32),
            "move": np.zeros((tags, tags), np.float32),
        }
        self.p["bias"][:, :, hidden : 2 * hidden] = 1  # remember at first

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, dict]:
        """Emission scores of windows ``x`` (n, length), and what the way back needs."""
        p, h_size, (n, length) = self.p, self.hidden, x.shape
        both = np.stack([x, x[:, ::-1]])  # the second direction reads backwards
        inputs = p["embed"][both]
        gates = (inputs.reshape(2, n * length, -1) @ p["into"] + p["bias"]).reshape(2, n, length, -1)
        h = c = np.zeros((2, n, h_size), np.float32)
        states = []
        for t in range(length):
            g = gates[:, :, t] + h @ p["back"]
            ifo, new = _sigmoid(g[..., : 3 * h_size]), np.tanh(g[..., 3 * h_size :])
            i, f, o = ifo[..., :h_size], ifo[..., h_size : 2 * h_size], ifo[..., 2 * h_size :]
            before, c = c, f * c + i * new
            squashed = np.tanh(c)
            states.append((h, before, i, f, o, new, squashed))
            h = o * squashed
            gates[:, :, t, :h_size] = h  # the gate's place is free now
        hs = gates[..., :h_size]
        joined = np.concatenate([hs[0], hs[1][:, ::-1]], axis=-1)
        return joined @ p["out"] + p["out_bias"], {"both": both, "inputs": inputs, "states": states, "joined": joined}

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self._forward(x)[0]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of tags ``y`` and its derivative by every weight."""
        emit, kept = self._forward(x)
        loss, d_emit, d_move = self._crf(emit, y)
        p, h_size, (n, length) = self.p, self.hidden, x.shape
        g = {"move": d_move, "out_bias": d_emit.sum((0, 1))}
        g["out"] = kept["joined"].reshape(n * length, -1).T @ d_emit.reshape(n * length, -1)
        d_joined = d_emit @ p["out"].T
        d_hs = np.stack([d_joined[..., :h_size], d_joined[:, ::-1, h_size:]])
        d_gates = np.empty((2, n, length, 4 * h_size), np.float32)
        g["back"] = np.zeros_like(p["back"])
        d_h = d_c = np.zeros((2, n, h_size), np.float32)
        for t in reversed(range(length)):
            h, before, i, f, o, new, squashed = kept["states"][t]
            d_h = d_h + d_hs[:, :, t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d = d_gates[:, :, t]
            d[..., :h_size] = d_c * new * i * (1 - i)
            d[..., h_size : 2 * h_size] = d_c * before * f * (1 - f)
            d[..., 2 * h_size : 3 * h_size] = d_h * squashed * o * (1 - o)
            d[..., 3 * h_size :] = d_c * i * (1 - new**2)
            g["back"] += h.transpose(0, 2, 1) @ d
            d_h, d_c = d @ p["back"].transpose(0, 2, 1), d_c * f
        flat = d_gates.reshape(2, n * length, -1)
        g["into"] = kept["inputs"].reshape(2, n * length, -1).transpose(0, 2, 1) @ flat
        g["bias"] = flat.sum(1, keepdims=True)
        d_inputs = (flat @ p["into"].transpose(0, 2, 1)).reshape(-1, p["embed"].shape[1])
        symbols = kept["both"].ravel()
        g["embed"] = np.stack([np.bincount(symbols, d, SYMBOLS) for d in d_inputs.T], axis=1).astype(np.float32)
        return loss, g

    def _crf(self, emit: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        move, (n, length, tags) = self.p["move"], emit.shape
        ahead, behind = np.empty_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, length):
            ahead[:, t] = _logsumexp(ahead[:, t - 1, :, None] + move, 1) + emit[:, t]
        for t in reversed(range(length - 1)):
            behind[:, t] = _logsumexp(move + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[:, -1], 1)
        one = np.eye(tags, dtype=np.float32)[y]
        d_emit = np.exp(ahead + behind - total[:, None, None]) - one
        pair = ahead[:, :-1, :, None] + move + (emit[:, 1:] + behind[:, 1:])[:, :, None, :]
        d_move = np.exp(pair - total[:, None, None, None]).sum((0, 1))
        d_move -= np.einsum("nti,ntj->ij", one[:, :-1], one[:, 1:])
        told = (emit * one).sum() + move[y[:, :-1], y[:, 1:]].sum()
        return float(total.sum() - told) / n, d_emit / n, d_move / n

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int, batch: int = 64, rate: float = 0.01, seed: int = 0) -> float:
        """Adam over random batches; returns the mean loss of the last tenth of the steps."""
        rng, losses = np.random.default_rng(seed), []
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            loss, g = self.gradients(x[rows], y[rows])
            losses.append(loss)
            norm = np.sqrt(sum(float((v**2).sum()) for v in g.values()))
            now = rate * min(1.0, 5 / (norm + 1e-9)), rate * (1 - 0.9 * step / steps)
            for k, d in g.items():
                d = d * (now[0] / rate)
                first[k] = 0.9 * first[k] + 0.1 * d
                second[k] = 0.99 * second[k] + 0.01 * d**2
                up = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                self.p[k] = (self.p[k] - now[1] * up).astype(np.float32)
        return float(np.mean(losses[-max(1, steps // 10) :]))

    def tag(self, x: np.ndarray) -> np.ndarray:
        """Most likely tags of every window (Viterbi)."""
        emit, move = self.scores(x), self.p["move"]
        n, length, _ = emit.shape
        best, came = emit[:, 0], []
        for t in range(1, length):
            paths = best[:, :, None] + move
            came.append(paths.argmax(1))
            best = paths.max(1) + emit[:, t]
        tags = np.empty((n, length), np.int64)
        tags[:, -1] = best.argmax(1)
        for t in reversed(range(length - 1)):
            tags[:, t] = came[t][np.arange(n), tags[:, t + 1]]
        return tags
