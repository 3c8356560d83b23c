"""A small bidirectional gated recurrent network with attention, in numpy.

Sequences have the shape (steps, batch, inputs).  Padding steps take no part in
the attention.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial(inputs: int, seed: int = 0) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) * 0.4 / np.sqrt(shape[0])).astype(np.float32)
    weights = {"query": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    for way in ("forth", "back"):
        weights |= {f"{way}_in": draw(inputs, 3 * HIDDEN), f"{way}_state": draw(HIDDEN, 3 * HIDDEN), f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}
    return weights


def _run(weights: dict, way: str, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of one direction for every step, and what its gradient needs."""
    h, kept = np.zeros((x.shape[1], HIDDEN), x.dtype), []
    states = np.empty((len(x), x.shape[1], HIDDEN), x.dtype)
    inside, state, bias = weights[f"{way}_in"], weights[f"{way}_state"], weights[f"{way}_bias"]
    for t in range(len(x)) if way == "forth" else reversed(range(len(x))):
        given, past = x[t] @ inside + bias, h @ state
        gates = _sigmoid(given[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[:, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
        if keep:
            kept.append((t, h, update, reset, fresh, past[:, 2 * HIDDEN:]))
        h = fresh + update * (h - fresh)
        states[t] = h
    return states, kept


def logits(weights: dict, x: np.ndarray, real: np.ndarray) -> np.ndarray:
    return _forward(weights, x, real, False)[0]


def _forward(weights: dict, x: np.ndarray, real: np.ndarray, keep: bool):
    runs = {way: _run(weights, way, x, keep) for way in ("forth", "back")}
    states = np.concatenate([runs["forth"][0], runs["back"][0]], axis=2)
    score = np.where(real, states @ weights["query"], np.float32(-30))
    share = np.exp(score - score.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    return pooled @ weights["out"] + weights["bias"], states, share, pooled, runs


def gradients(weights: dict, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy of the labels and its gradient."""
    logit, states, share, pooled, runs = _forward(weights, x, real, True)
    loss = float(np.mean(np.logaddexp(0, logit) - labels * logit))
    d_logit = ((_sigmoid(logit) - labels) / len(labels)).astype(x.dtype)
    d_pooled = d_logit[:, None] * weights["out"]
    d_share = np.einsum("bh,tbh->tb", d_pooled, states)
    d_score = np.where(real, share * (d_share - (share * d_share).sum(axis=0)), 0)
    d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * weights["query"]
    out = {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True), "query": np.einsum("tb,tbh->h", d_score, states)}
    for way, part in (("forth", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
        state = weights[f"{way}_state"]
        d_in, d_state, d_bias = (np.zeros_like(weights[f"{way}_{what}"]) for what in ("in", "state", "bias"))
        d_h = np.zeros_like(states[0, :, part])
        for t, h, update, reset, fresh, past in reversed(runs[way][1]):
            d_h = d_h + d_states[t, :, part]
            d_fresh = d_h * (1 - update) * (1 - fresh * fresh)
            d_update = d_h * (h - fresh) * update * (1 - update)
            d_reset = d_fresh * past * reset * (1 - reset)
            d_given = np.concatenate([d_update, d_reset, d_fresh], axis=1)
            d_past = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
            d_in += x[t].T @ d_given
            d_bias += d_given.sum(axis=0)
            d_state += h.T @ d_past
            d_h = d_h * update + d_past @ state.T
        out |= {f"{way}_in": d_in, f"{way}_state": d_state, f"{way}_bias": d_bias}
    return loss, out


def fit(x: np.ndarray, real: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.01, seed: int = 0) -> dict[str, np.ndarray]:
    """Train on (steps, examples, inputs) by Adam, with as many examples of either label in each batch."""
    random, weights = np.random.default_rng(seed), initial(x.shape[2], seed)
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    kinds = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, steps + 1):
        rows = np.concatenate([random.choice(kind, batch // 2) for kind in kinds])
        _, slope = gradients(weights, x[:, rows], real[:, rows], labels[rows].astype(np.float32))
        for k, g in slope.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            weights[k] = (weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return weights
