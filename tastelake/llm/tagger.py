"""A character tagger in numpy: a bidirectional LSTM whose outputs feed a linear-chain CRF.

The LSTM reads a window of characters in both directions and gives each character a score
for every tag. The CRF adds a score for every step from one tag to the next, is trained on
the likelihood of the whole tag sequence, and decodes the best sequence.
"""

from __future__ import annotations

import numpy as np

#: Characters are seen as classes: printable ASCII each by itself, other letters, the rest,
#: and the padding behind the end of a text.
CLASSES = 98
_OTHER_LETTER, _OTHER, _PAD = 95, 96, 97


def classes(text: str, width: int) -> np.ndarray:
    """The classes of a text's characters, padded to ``width``."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    out = np.full(width, _PAD, np.int64)
    out[:len(code)] = np.where((code >= 32) & (code < 127), code - 32, np.where(code >= 192, _OTHER_LETTER, _OTHER))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class CharTagger:
    """Parameters by name in ``p``: for either direction the input table, recurrent weights
    and gates' bias, then the output layer and the CRF's transitions."""

    def __init__(self, tags: int, hidden: int = 20, seed: int = 5):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, s=0.3: rng.normal(0, s, shape).astype(np.float32)
        self.hidden, self.tags = hidden, tags
        self.p = {"out": normal(2 * hidden, tags), "out_bias": np.zeros(tags, np.float32), "step": normal(tags, tags, s=0.1)}
        for side in "fb":
            self.p |= {f"in_{side}": normal(CLASSES, 4 * hidden), f"rec_{side}": normal(hidden, 4 * hidden, s=hidden**-0.5),
                       f"bias_{side}": np.repeat([0, 1, 0, 0], hidden).astype(np.float32)}

    def _lstm(self, x: np.ndarray, side: str, keep: bool):
        """Hidden states (time, batch, hidden) of one direction; with ``keep`` also what the
        backward pass needs. The gates are input, forget, output and candidate."""
        t_count, n, h = x.shape[0], x.shape[1], self.hidden
        table, rec = self.p[f"in_{side}"] + self.p[f"bias_{side}"], self.p[f"rec_{side}"]
        out, state, cell, saved = np.zeros((t_count, n, h), np.float32), np.zeros((n, h), np.float32), np.zeros((n, h), np.float32), []
        for t in range(t_count) if side == "f" else range(t_count - 1, -1, -1):
            z = table[x[t]] + state @ rec
            gate, new = _sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            before, last = cell, state
            cell = gate[:, h:2 * h] * cell + gate[:, :h] * new
            squashed = np.tanh(cell)
            state = gate[:, 2 * h:] * squashed
            out[t] = state
            if keep:
                saved.append((t, gate, new, before, last, squashed))
        return out, saved

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """(time, batch, tags) scores of windows of character classes (batch, time)."""
        both = np.concatenate([self._lstm(x.T, side, False)[0] for side in "fb"], 2)
        return both @ self.p["out"] + self.p["out_bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence (batch, time) of each window."""
        scores, step = self.emissions(x), self.p["step"]
        best, back = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + step
            back[t] = paths.argmax(1)
            best = paths.max(1) + scores[t]
        tags = np.zeros(x.shape, np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = back[t][np.arange(len(x)), tags[:, t]]
        return tags

    def _crf(self, scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean negative log likelihood of the tags, and its gradients by scores and steps."""
        t_count, n, _ = scores.shape
        step, rows = self.p["step"], np.arange(n)
        log_sum = lambda a, axis: (m := a.max(axis, keepdims=True)).squeeze(axis) + np.log(np.exp(a - m).sum(axis))
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, t_count):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + step, 1) + scores[t]
        for t in range(t_count - 2, -1, -1):
            behind[t] = log_sum(step + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        by_score = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + step + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        by_step = pairs.sum((0, 1))
        gold = scores[0][rows, tags[0]].copy()
        for t in range(t_count):
            by_score[t][rows, tags[t]] -= 1
            if t:
                gold += step[tags[t - 1], tags[t]] + scores[t][rows, tags[t]]
        np.subtract.at(by_step, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        return float((total - gold).mean()), by_score / n, by_step / n

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The loss of a batch of windows and tags (batch, time), and its gradients."""
        h, grads = self.hidden, {}
        sides = {side: self._lstm(x.T, side, True) for side in "fb"}
        both = np.concatenate([out for out, _ in sides.values()], 2)
        loss, by_score, grads["step"] = self._crf(both @ self.p["out"] + self.p["out_bias"], tags.T)
        grads["out"], grads["out_bias"] = np.tensordot(both, by_score, ((0, 1), (0, 1))), by_score.sum((0, 1))
        by_both = by_score @ self.p["out"].T
        for i, (side, (_, saved)) in enumerate(sides.items()):
            rec = self.p[f"rec_{side}"]
            by_rec, every_z = np.zeros_like(rec), np.zeros((len(saved), len(x), 4 * h), np.float32)
            by_state, by_cell = np.zeros((len(x), h), np.float32), np.zeros((len(x), h), np.float32)
            for t, gate, new, before, last, squashed in reversed(saved):
                by_state = by_state + by_both[t][:, i * h:(i + 1) * h]
                by_cell = by_cell + by_state * gate[:, 2 * h:] * (1 - squashed**2)
                by_gate = np.concatenate([by_cell * new, by_cell * before, by_state * squashed], 1) * gate * (1 - gate)
                by_z = np.concatenate([by_gate, by_cell * gate[:, :h] * (1 - new**2)], 1)
                by_rec += last.T @ by_z
                every_z[t] = by_z
                by_state, by_cell = by_z @ rec.T, by_cell * gate[:, h:2 * h]
            # Rows of the same character are added up at once.
            order = np.argsort(x.T, axis=None, kind="stable")
            own, first = np.unique(x.T.ravel()[order], return_index=True)
            by_in = np.zeros((CLASSES, 4 * h), np.float32)
            by_in[own] = np.add.reduceat(every_z.reshape(-1, 4 * h)[order], first)
            grads |= {f"rec_{side}": by_rec, f"in_{side}": by_in, f"bias_{side}": by_in.sum(0)}
        return loss, grads

    def fit(self, x: np.ndarray, tags: np.ndarray, epochs: int = 10, batch: int = 48, rate: float = 0.01, seed: int = 5) -> list[float]:
        """Train by Adam on windows and tags (n, time); returns the mean loss of each epoch."""
        rng, moments, t, losses = np.random.default_rng(seed), {k: [np.zeros_like(v)] * 2 for k, v in self.p.items()}, 0, []
        for epoch in range(epochs):
            order, own = rng.permutation(len(x)), []
            for i in range(0, len(x), batch):
                pick, t = order[i:i + batch], t + 1
                loss, grads = self.gradients(x[pick], tags[pick])
                own.append(loss)
                norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
                for k, g in grads.items():
                    g = g * min(1, 5 / (norm + 1e-9))
                    m, v = moments[k] = [0.9 * moments[k][0] + 0.1 * g, 0.99 * moments[k][1] + 0.01 * g**2]
                    self.p[k] = (self.p[k] - rate * (0.7**epoch if epoch > epochs // 2 else 1) * (m / (1 - 0.9**t))
                                 / (np.sqrt(v / (1 - 0.99**t)) + 1e-7)).astype(np.float32)
            losses.append(float(np.mean(own)))
        return losses
