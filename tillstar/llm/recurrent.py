"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters as a vector of its own joined with the mean vector of its
first 3, 5 and 7 bytes.  Two recurrent layers read a window forwards and
backwards, attention weighs the words, and a logistic unit scores the window.
"""

from __future__ import annotations

import numpy as np

WORD, HIDDEN = 8, 8  # sizes of a word's (and its characters') vector, and of each direction's state
BUCKETS = 1 << 16
UNKNOWN, FILLER = 0, 1  # buckets with a zero vector: features seen too rarely, and places beyond a text's end
FEATURES = 4  # the word, and three runs of its first bytes

Params = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_network(seed: int = 3) -> Params:
    rng = np.random.default_rng(seed)
    shapes = {
        "word": (BUCKETS, WORD), "char": (BUCKETS, WORD),
        "in_f": (2 * WORD, 3 * HIDDEN), "in_b": (2 * WORD, 3 * HIDDEN), "rec_f": (HIDDEN, 3 * HIDDEN), "rec_b": (HIDDEN, 3 * HIDDEN),
        "focus": (2 * HIDDEN,), "out": (2 * HIDDEN,),
    }
    net = {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    net["word"][:2] = net["char"][:2] = 0
    return net | {"bias_f": np.zeros(3 * HIDDEN, np.float32), "bias_b": np.zeros(3 * HIDDEN, np.float32), "bias": np.zeros(1, np.float32)}


def word_vectors(net: Params, features: np.ndarray) -> np.ndarray:
    """Input vectors of words given as (..., FEATURES) buckets."""
    chars = net["char"][features[..., 1]] + net["char"][features[..., 2]] + net["char"][features[..., 3]]
    return np.concatenate([net["word"][features[..., 0]], chars / 3], axis=-1)


def _read(inputs: np.ndarray, weights: np.ndarray, trace: list | None) -> np.ndarray:
    """States (step x window x HIDDEN) of one direction over projected inputs (step x window x 3 HIDDEN)."""
    h = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states = np.empty((len(inputs), *h.shape), np.float32)
    for t, x in enumerate(inputs):
        past = h @ weights
        gates = _sigmoid(x[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(x[:, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((h, update, reset, fresh, past[:, 2 * HIDDEN :]))
        h = fresh + update * (h - fresh)
        states[t] = h
    return states


def _read_back(grad: np.ndarray, weights: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of the recurrent weights."""
    out, total = np.empty((*grad.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(weights)
    carry = np.zeros_like(grad[0])
    for t in range(len(grad) - 1, -1, -1):
        h, update, reset, fresh, past = trace[t]
        dh = grad[t] + carry
        d_fresh = dh * (1 - update) * (1 - fresh * fresh)
        d_update = dh * (h - fresh) * update * (1 - update)
        d_reset = d_fresh * past * reset * (1 - reset)
        out[t] = np.concatenate([d_update, d_reset, d_fresh], axis=1)
        inner = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
        total += h.T @ inner
        carry = dh * update + inner @ weights.T
    return out, total


def _attend(net: Params, states: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    weight = np.where(filled, states @ net["focus"], np.float32(-1e9))
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    return weight, pooled, pooled @ net["out"] + net["bias"]


def word_inputs(net: Params, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each word feeds into the two directions; the last row, added here, fills short windows."""
    vectors = word_vectors(net, np.concatenate([features, np.full((1, FEATURES), FILLER, features.dtype)]))
    return vectors @ net["in_f"] + net["bias_f"], vectors @ net["in_b"] + net["bias_b"]


def window_logits(net: Params, inputs: tuple[np.ndarray, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Logit of each window, a column of word numbers into ``inputs``."""
    ahead, behind = inputs
    filled = windows < len(ahead) - 1
    forward = _read(ahead[windows], net["rec_f"], None)
    backward = _read(behind[windows[::-1]], net["rec_b"], None)[::-1]
    return _attend(net, np.concatenate([forward, backward], axis=2), filled)[2]


def gradients(net: Params, features: np.ndarray, labels: np.ndarray) -> tuple[float, Params]:
    """Mean log loss over windows (step x window x FEATURES) and its gradient for every parameter."""
    x = word_vectors(net, features)
    filled = features[..., 0] != FILLER
    ahead, behind = [], []
    forward = _read(x @ net["in_f"] + net["bias_f"], net["rec_f"], ahead)
    backward = _read(x[::-1] @ net["in_b"] + net["bias_b"], net["rec_b"], behind)[::-1]
    states = np.concatenate([forward, backward], axis=2)
    weight, pooled, logits = _attend(net, states, filled)
    p = _sigmoid(logits)
    d_logit = ((p - labels) / len(labels)).astype(np.float32)
    d_pooled = d_logit[:, None] * net["out"]
    pull = np.einsum("tbh,bh->tb", states, d_pooled)
    d_focus = weight * (pull - (weight * pull).sum(axis=0))
    d_states = weight[..., None] * d_pooled + d_focus[..., None] * net["focus"]
    in_f, rec_f = _read_back(d_states[..., :HIDDEN], net["rec_f"], ahead)
    in_b, rec_b = _read_back(d_states[::-1, :, HIDDEN:], net["rec_b"], behind)
    in_b = in_b[::-1]
    d_x = in_f @ net["in_f"].T + in_b @ net["in_b"].T
    d_word, d_char = np.zeros_like(net["word"]), np.zeros_like(net["char"])
    np.add.at(d_word, features[..., 0], d_x[..., :WORD])
    for i in range(1, FEATURES):
        np.add.at(d_char, features[..., i], d_x[..., WORD:] / 3)
    d_word[:2] = d_char[:2] = 0
    loss = float(-np.mean(np.log(np.where(labels > 0, p, 1 - p) + 1e-9)))
    return loss, {
        "word": d_word, "char": d_char, "rec_f": rec_f, "rec_b": rec_b,
        "in_f": np.einsum("tbi,tbo->io", x, in_f), "in_b": np.einsum("tbi,tbo->io", x, in_b),
        "bias_f": in_f.sum(axis=(0, 1)), "bias_b": in_b.sum(axis=(0, 1)),
        "focus": np.einsum("tb,tbh->h", d_focus, states), "out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True),
    }


def train(net: Params, features: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 256, rate: float = 0.01) -> Params:
    """``steps`` steps of Adam over shuffled batches of windows (step x window x FEATURES), however few there are."""
    rng = np.random.default_rng(5)
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    step = 0
    while step < steps:
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            _, grads = gradients(net, features[:, chosen], labels[chosen])
            step += 1
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                net[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    return net
