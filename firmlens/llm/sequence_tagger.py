"""A character-level bidirectional LSTM with CRF transitions, in NumPy.

Takes windows of equal length as arrays of character codes (see ``codes``). Characters index the input
weights directly, which is the same as an embedding followed by a linear layer.
"""

from __future__ import annotations

import numpy as np

UNITS = 16
CHARACTERS = 129


def codes(text: str) -> np.ndarray:
    """ASCII characters as themselves; all others share one code."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), CHARACTERS - 1).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """One tag of ``tags`` for each character of a window."""

    def __init__(self, tags: int, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.weights = {"out": draw(0, 0.2, (2 * UNITS, tags)), "bias": np.zeros(tags),
                        "move": np.eye(tags)}
        for side in ("ahead", "back"):
            self.weights[f"{side}_in"] = draw(0, 0.3, (CHARACTERS, 4 * UNITS))
            self.weights[f"{side}_own"] = draw(0, 0.2, (UNITS, 4 * UNITS))
            # Remember by default.
            self.weights[f"{side}_gate"] = np.repeat([0.0, 1.0, 0.0, 0.0], UNITS)

    def _run(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """The LSTM's outputs over time (time, window, unit) and what the gradient needs."""
        w_in, own, gate = (self.weights[f"{side}_{k}"] for k in ("in", "own", "gate"))
        h = c = np.zeros((len(x), UNITS))
        outputs, trail = np.empty((x.shape[1], len(x), UNITS)), []
        for t in range(x.shape[1]):
            z = w_in[x[:, t]] + h @ own + gate
            i, f, o = (_sigmoid(z[:, k * UNITS:(k + 1) * UNITS]) for k in range(3))
            g = np.tanh(z[:, 3 * UNITS:])
            before, c = (h, c), f * c + i * g
            h = o * np.tanh(c)
            outputs[t] = h
            trail.append((before, i, f, o, g, c))
        return outputs, trail

    def _gradient(self, side: str, x: np.ndarray, trail: list, d_out: np.ndarray) -> dict:
        own = self.weights[f"{side}_own"]
        d_in, d_own, d_gate = np.zeros((CHARACTERS, 4 * UNITS)), np.zeros_like(own), np.zeros(4 * UNITS)
        d_h = d_c = np.zeros((len(x), UNITS))
        for t in reversed(range(x.shape[1])):
            (h, c_before), i, f, o, g, c = trail[t]
            d_h, squashed = d_h + d_out[t], np.tanh(c)
            d_c = d_c + d_h * o * (1 - squashed ** 2)
            d_z = np.hstack([d_c * g * i * (1 - i), d_c * c_before * f * (1 - f),
                             d_h * squashed * o * (1 - o), d_c * i * (1 - g ** 2)])
            np.add.at(d_in, x[:, t], d_z)
            d_own += h.T @ d_z
            d_gate += d_z.sum(axis=0)
            d_h, d_c = d_z @ own.T, d_c * f
        return {f"{side}_in": d_in, f"{side}_own": d_own, f"{side}_gate": d_gate}

    def _emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, trail = self._run("ahead", x)
        back, trail_back = self._run("back", x[:, ::-1])
        hidden = np.concatenate([ahead, back[::-1]], axis=2)
        return hidden @ self.weights["out"] + self.weights["bias"], hidden, trail, trail_back

    def gradient(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """The mean negative log-likelihood of the tags and its gradient."""
        scores, hidden, trail, trail_back = self._emissions(x)
        move, time, size = self.weights["move"], len(scores), len(x)
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, time):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + move, 1)
        for t in reversed(range(time - 1)):
            back[t] = _log_sum(move + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        wanted = np.eye(scores.shape[2])[tags.T]
        d_scores = (np.exp(ahead + back - total[:, None]) - wanted) / size
        pairs = np.exp(ahead[:-1, :, :, None] + move + (scores[1:] + back[1:])[:, :, None, :]
                       - total[:, None, None])
        d_move = (pairs.sum(axis=(0, 1)) - np.einsum("tbi,tbj->ij", wanted[:-1], wanted[1:])) / size
        gold = (scores * wanted).sum() + move[tags[:, :-1], tags[:, 1:]].sum()
        d_hidden = d_scores @ self.weights["out"].T
        result = {"out": np.einsum("tbh,tbk->hk", hidden, d_scores), "bias": d_scores.sum(axis=(0, 1)),
                  "move": d_move}
        result |= self._gradient("ahead", x, trail, d_hidden[:, :, :UNITS])
        result |= self._gradient("back", x[:, ::-1], trail_back, d_hidden[::-1, :, UNITS:])
        return float(total.sum() - gold) / size, result

    def fit(self, x: np.ndarray, tags: np.ndarray, rounds: int, batch: int = 32, rate: float = 0.02) -> None:
        """Adam over shuffled batches."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        order, step = np.random.default_rng(1), 0
        for _ in range(rounds):
            for part in np.array_split(order.permutation(len(x)), max(1, len(x) // batch)):
                step += 1
                for k, g in self.gradient(x[part], tags[part])[1].items():
                    g = np.clip(g, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                                        / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8))

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most likely tag sequence of each window."""
        scores = self._emissions(x)[0]
        best, came = scores[0], []
        for step in scores[1:]:
            ways = best[:, :, None] + self.weights["move"]
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + step
        tags = [best.argmax(axis=1)]
        for way in reversed(came):
            tags.append(way[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
