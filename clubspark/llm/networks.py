"""A small bidirectional LSTM that labels every element of a sequence, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(inputs: int, hidden: int, seed: int = 0) -> Weights:
    """Random weights of both directions and the output layer; the forget gates start open."""
    rng = np.random.default_rng(seed)
    weights: Weights = {"out": rng.normal(0, 0.1, (2 * hidden, 1)), "out_bias": np.zeros(1)}
    for way in ("ahead", "back"):
        weights[way] = rng.normal(0, (inputs + hidden) ** -0.5, (inputs + hidden, 4 * hidden))
        weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, mask: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step of x (steps, rows, inputs); a masked step leaves the state as it is."""
    hidden = w.shape[1] // 4
    h = c = np.zeros((x.shape[1], hidden), np.float32)
    states, tape = np.empty((*x.shape[:2], hidden), np.float32), []
    given = x @ w[:-hidden] + b
    for t in range(len(x)):
        gates = given[t] + h @ w[-hidden:]
        i, f, o = (_sigmoid(gates[:, k * hidden:(k + 1) * hidden]) for k in range(3))
        g = np.tanh(gates[:, 3 * hidden:])
        m = mask[t][:, None]
        new_c = m * (f * c + i * g) + (1 - m) * c
        squashed = np.tanh(new_c)
        new_h = m * o * squashed + (1 - m) * h
        tape.append((h, c, i, f, o, g, squashed, m))
        h, c = new_h, new_c
        states[t] = h
    return states, tape


def _learn(x: np.ndarray, tape: list, w: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of w and its bias, given the gradient of every state."""
    hidden = w.shape[1] // 4
    dw, db = np.zeros_like(w), np.zeros(w.shape[1], np.float32)
    dh = dc = np.zeros((x.shape[1], hidden), np.float32)
    for t in reversed(range(len(x))):
        h, c, i, f, o, g, squashed, m = tape[t]
        dh = dh + wanted[t]
        inner = dc + dh * o * (1 - squashed**2)
        inner_m = inner * m
        gates = np.concatenate(
            [inner_m * g * i * (1 - i), inner_m * c * f * (1 - f), dh * m * squashed * o * (1 - o), inner_m * i * (1 - g**2)], axis=1
        )
        dw += np.concatenate([x[t], h], axis=1).T @ gates
        db += gates.sum(axis=0)
        dh = dh * (1 - m) + gates @ w[-hidden:].T
        dc = inner_m * f + dc * (1 - m)
    return dw, db


def label(weights: Weights, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Probability of the positive label for each step and row."""
    ahead, _ = _run(x, mask, weights["ahead"], weights["ahead_bias"])
    back, _ = _run(x[::-1], mask[::-1], weights["back"], weights["back_bias"])
    return _sigmoid((np.concatenate([ahead, back[::-1]], axis=2) @ weights["out"] + weights["out_bias"])[..., 0])


def gradients(weights: Weights, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, known: np.ndarray) -> Weights:
    """Gradient of the mean log loss over the steps whose label is known."""
    ahead, tape_a = _run(x, mask, weights["ahead"], weights["ahead_bias"])
    back, tape_b = _run(x[::-1], mask[::-1], weights["back"], weights["back_bias"])
    states = np.concatenate([ahead, back[::-1]], axis=2)
    odds = (states @ weights["out"] + weights["out_bias"])[..., 0]
    error = ((_sigmoid(odds) - labels) * known / max(1, known.sum()))[..., None].astype(np.float32)
    wanted = error @ weights["out"].T
    hidden = ahead.shape[2]
    found = {"out": np.einsum("tbh,tbo->ho", states, error), "out_bias": error.sum(axis=(0, 1))}
    found["ahead"], found["ahead_bias"] = _learn(x, tape_a, weights["ahead"], wanted[..., :hidden])
    found["back"], found["back_bias"] = _learn(x[::-1], tape_b, weights["back"], wanted[::-1, :, hidden:])
    return found


class Adam:
    """Adaptive steps along the gradients."""

    def __init__(self, weights: Weights, rate: float):
        self.rate, self.step = rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, weights: Weights, found: Weights) -> None:
        self.step += 1
        scale = self.rate * (1 - 0.999**self.step) ** 0.5 / (1 - 0.9**self.step)
        for k, g in found.items():
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.999 * self.square[k] + 0.001 * g * g
            weights[k] = (weights[k] - scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)
