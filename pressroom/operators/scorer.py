"""The hybrid scorer's arithmetic, run inside Spark tasks on NumPy arrays.

Architecture: the user embedding, the article embedding and the article's
content vector are concatenated, then Dense(32) + ReLU -> LayerNorm ->
Dropout(0.3) -> Dense(16) + ReLU -> LayerNorm -> Dropout(0.3) -> Dense(1) +
sigmoid. An L2 penalty applies to both embeddings and both hidden kernels.
Training is mini-batch Adam with per-tensor gradient clipping.

This module only holds the per-batch maths. Spark decides which rows a task
sees (see ``training``); nothing here reads or writes tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ScorerConfig:
    embedding_dim: int = 16
    hidden1: int = 32
    hidden2: int = 16
    dropout: float = 0.3
    l2: float = 0.01
    layer_norm_eps: float = 1e-3
    learning_rate: float = 1e-3
    min_learning_rate: float = 1e-4
    clip_norm: float = 1.0
    adam_beta1: float = 0.9
    adam_beta2: float = 0.999
    adam_eps: float = 1e-7
    batch_size: int = 1024
    max_epochs: int = 5
    patience: int = 2
    embedding_init: float = 0.05
    seed: int = 42

    def as_dict(self) -> dict:
        return dict(self.__dict__)


DENSE_NAMES = ["W1", "b1", "g1", "be1", "W2", "b2", "g2", "be2", "W3", "b3"]


def init_dense(width: int, cfg: ScorerConfig) -> dict[str, np.ndarray]:
    """Glorot-uniform kernels, zero biases, unit LayerNorm scales."""
    rng = np.random.default_rng(cfg.seed)
    d_in = 2 * cfg.embedding_dim + width

    def glorot(fan_in, fan_out):
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        return rng.uniform(-limit, limit, size=(fan_in, fan_out))

    return {
        "W1": glorot(d_in, cfg.hidden1),
        "b1": np.zeros(cfg.hidden1),
        "g1": np.ones(cfg.hidden1),
        "be1": np.zeros(cfg.hidden1),
        "W2": glorot(cfg.hidden1, cfg.hidden2),
        "b2": np.zeros(cfg.hidden2),
        "g2": np.ones(cfg.hidden2),
        "be2": np.zeros(cfg.hidden2),
        "W3": glorot(cfg.hidden2, 1),
        "b3": np.zeros(1),
    }


def _layer_norm(a, g, b, eps):
    mu = a.mean(axis=-1, keepdims=True)
    var = a.var(axis=-1, keepdims=True)
    inv = 1.0 / np.sqrt(var + eps)
    xh = (a - mu) * inv
    return xh * g + b, (xh, inv)


def _layer_norm_back(dout, g, cache):
    xh, inv = cache
    n = xh.shape[-1]
    dxh = dout * g
    dg = (dout * xh).sum(axis=0)
    db = dout.sum(axis=0)
    da = inv / n * (n * dxh - dxh.sum(axis=-1, keepdims=True) - xh * (dxh * xh).sum(axis=-1, keepdims=True))
    return da, dg, db


def _tail(z1, w, cfg, masks=None):
    """From the first pre-activation to the logit; keeps what backward needs."""
    a1 = np.maximum(z1, 0.0)
    n1, ln1 = _layer_norm(a1, w["g1"], w["be1"], cfg.layer_norm_eps)
    d1 = n1 if masks is None else n1 * masks[0]
    z2 = d1 @ w["W2"] + w["b2"]
    a2 = np.maximum(z2, 0.0)
    n2, ln2 = _layer_norm(a2, w["g2"], w["be2"], cfg.layer_norm_eps)
    d2 = n2 if masks is None else n2 * masks[1]
    z3 = d2 @ w["W3"] + w["b3"]
    return z3[:, 0], (z1, ln1, d1, z2, ln2, d2)


def sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def predict(u, e, f, w, cfg: ScorerConfig) -> np.ndarray:
    """Probabilities for aligned rows of user vectors, article vectors and content; no dropout."""
    x = np.concatenate([u, e, f], axis=1)
    z, _ = _tail(x @ w["W1"] + w["b1"], w, cfg)
    return sigmoid(z)


def split_first_layer(w, cfg: ScorerConfig):
    """The first layer is linear in each input, so it splits into a user part and
    an article part that can be computed once per user and once per article."""
    k = cfg.embedding_dim
    return w["W1"][:k], w["W1"][k : 2 * k], w["W1"][2 * k :]


def user_part(u, w, cfg):
    wu, _, _ = split_first_layer(w, cfg)
    return u @ wu


def item_part(e, f, w, cfg):
    _, wi, wf = split_first_layer(w, cfg)
    return e @ wi + f @ wf + w["b1"]


def _normed_dense(a, g, b, kernel, bias, eps):
    """LayerNorm and the dense layer after it, for rows of activations, without writing the normalised rows."""
    scaled = g[:, None] * kernel
    mean = a.mean(axis=1)
    deviation = np.sqrt(np.maximum(np.einsum("ij,ij->i", a, a) / a.shape[1] - mean * mean, 0.0) + eps)
    return (a @ scaled - mean[:, None] * scaled.sum(axis=0)) / deviation[:, None] + (b @ kernel + bias), deviation


def predict_from_parts(pu, qi, w, cfg: ScorerConfig) -> np.ndarray:
    """Probabilities for every (user, article) of a block: ``pu`` is users x 32,
    ``qi`` articles x 32; returns users x articles."""
    z = logits_of_sums((pu[:, None, :] + qi[None, :, :]).reshape(-1, qi.shape[1]), w, cfg)
    return sigmoid(z).reshape(len(pu), len(qi))


def logits_of_sums(a1, w, cfg: ScorerConfig) -> np.ndarray:
    """Logits for rows that each hold the sum of a user part and an article part; overwrites them."""
    np.maximum(a1, 0.0, out=a1)
    a2, _ = _normed_dense(a1, w["g1"], w["be1"], w["W2"], w["b2"], cfg.layer_norm_eps)
    np.maximum(a2, 0.0, out=a2)
    z, _ = _normed_dense(a2, w["g2"], w["be2"], w["W3"], w["b3"], cfg.layer_norm_eps)
    return z[:, 0]


def logits_around(pu, qi, radius: float, w, cfg: ScorerConfig) -> tuple[np.ndarray, np.ndarray]:
    """Per article, the logit of the user part ``pu``, and the most by which it can
    differ for any user part within ``radius`` of it.

    ReLU never stretches a distance, a kernel does by its spectral norm at most, and
    LayerNorm by one over the smallest deviation of the activations on the way."""
    reach, a = radius, np.maximum(pu + qi, 0.0)
    for g, b, kernel, bias in (("g1", "be1", "W2", "b2"), ("g2", "be2", "W3", "b3")):
        z, deviation = _normed_dense(a, w[g], w[b], w[kernel], w[bias], cfg.layer_norm_eps)
        smallest = np.maximum(deviation - reach / np.sqrt(a.shape[1]), np.sqrt(cfg.layer_norm_eps))
        reach = reach / smallest * np.linalg.norm(w[g][:, None] * w[kernel], 2)
        a = np.maximum(z, 0.0)
    return z[:, 0], reach


def predict_pairs(pu, qi, w, cfg: ScorerConfig) -> np.ndarray:
    """Probabilities for aligned rows of user and article parts.

    Each row is summed in the same order however many rows come with it, so a
    pair has one score in any batch; matrix products don't promise that."""
    times = lambda x, kernel: sum(x[:, j, None] * kernel[j] for j in range(len(kernel)))
    a1 = np.maximum(pu + qi, 0.0)
    d1, _ = _layer_norm(a1, w["g1"], w["be1"], cfg.layer_norm_eps)
    a2 = np.maximum(times(d1, w["W2"]) + w["b2"], 0.0)
    d2, _ = _layer_norm(a2, w["g2"], w["be2"], cfg.layer_norm_eps)
    return sigmoid((times(d2, w["W3"]) + w["b3"])[:, 0])


def shares(rows: np.ndarray) -> np.ndarray:
    """1 / (times each entry of ``rows`` occurs in it), as a column; the shares of a repeated row add up to 1."""
    _, inverse, counts = np.unique(rows, return_inverse=True, return_counts=True)
    return (1.0 / counts)[inverse][:, None]


def loss_and_grads(u, e, f, y, w, cfg: ScorerConfig, rng=None, u_share=1.0, e_share=1.0):
    """Mean binary cross-entropy plus L2, and gradients for the dense weights and
    for each row of ``u`` and ``e``. With ``rng`` dropout is on. Where one embedding
    stands in several rows, ``u_share`` and ``e_share`` split its L2 penalty between
    them, so that it counts once."""
    bsz = len(y)
    x = np.concatenate([u, e, f], axis=1)
    masks = None
    if rng is not None and cfg.dropout > 0:
        keep = 1.0 - cfg.dropout
        masks = [(rng.random((bsz, n), dtype=np.float32) < keep) * x.dtype.type(1 / keep) for n in (cfg.hidden1, cfg.hidden2)]
    z, (z1, ln1, d1, z2, ln2, d2) = _tail(x @ w["W1"] + w["b1"], w, cfg, masks)
    bce = np.mean(np.logaddexp(0.0, z) - y * z)
    l2 = cfg.l2 * (np.sum(w["W1"] ** 2) + np.sum(w["W2"] ** 2) + np.sum(u_share * u**2) + np.sum(e_share * e**2))
    g = {}
    dz3 = ((sigmoid(z) - y) / bsz)[:, None]
    g["W3"] = d2.T @ dz3
    g["b3"] = dz3.sum(axis=0)
    dd2 = dz3 @ w["W3"].T
    dn2 = dd2 if masks is None else dd2 * masks[1]
    da2, g["g2"], g["be2"] = _layer_norm_back(dn2, w["g2"], ln2)
    dz2 = da2 * (z2 > 0)
    g["W2"] = d1.T @ dz2 + 2 * cfg.l2 * w["W2"]
    g["b2"] = dz2.sum(axis=0)
    dd1 = dz2 @ w["W2"].T
    dn1 = dd1 if masks is None else dd1 * masks[0]
    da1, g["g1"], g["be1"] = _layer_norm_back(dn1, w["g1"], ln1)
    dz1 = da1 * (z1 > 0)
    g["W1"] = x.T @ dz1 + 2 * cfg.l2 * w["W1"]
    g["b1"] = dz1.sum(axis=0)
    dx = dz1 @ w["W1"].T
    k = cfg.embedding_dim
    du = dx[:, :k] + 2 * cfg.l2 * u_share * u
    de = dx[:, k : 2 * k] + 2 * cfg.l2 * e_share * e
    return bce + l2, g, du, de


def _clip(grad, clip_norm):
    norm = np.sqrt(np.sum(grad * grad))
    return grad * (clip_norm / norm) if norm > clip_norm else grad


class Adam:
    """Adam with per-tensor clipping; embedding rows are updated lazily (only rows
    seen in a batch move, each with its own step count)."""

    def __init__(self, cfg: ScorerConfig, lr: float):
        self.cfg = cfg
        self.lr = lr
        self.m: dict = {}
        self.v: dict = {}
        self.t: dict = {}

    def _step(self, key, param, grad):
        c = self.cfg
        m = self.m.get(key, 0.0)
        v = self.v.get(key, 0.0)
        t = self.t.get(key, 0) + 1
        m = c.adam_beta1 * m + (1 - c.adam_beta1) * grad
        v = c.adam_beta2 * v + (1 - c.adam_beta2) * grad * grad
        self.m[key], self.v[key], self.t[key] = m, v, t
        mh = m / (1 - c.adam_beta1**t)
        vh = v / (1 - c.adam_beta2**t)
        return param - self.lr * mh / (np.sqrt(vh) + c.adam_eps)

    def update_dense(self, w, g):
        for name in DENSE_NAMES:
            w[name] = self._step(name, w[name], _clip(g[name], self.cfg.clip_norm))

    def update_rows(self, table: np.ndarray, kind: str, rows: np.ndarray, grads: np.ndarray):
        """Sum the gradients of repeated rows, clip the table's gradient as one
        tensor, then step each touched row with its own moments and step count."""
        c = self.cfg
        order = np.argsort(rows, kind="stable")
        firsts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        uniq = rows[order[firsts]]
        summed = _clip(np.add.reduceat(grads[order], firsts), c.clip_norm)
        if kind not in self.m:
            self.m[kind] = np.zeros_like(table)
            self.v[kind] = np.zeros_like(table)
            self.t[kind] = np.zeros(len(table), dtype=table.dtype)
        m, v, t = self.m[kind], self.v[kind], self.t[kind]
        t[uniq] += 1
        steps = t[uniq][:, None]
        m[uniq] = mean = c.adam_beta1 * m[uniq] + (1 - c.adam_beta1) * summed
        v[uniq] = square = c.adam_beta2 * v[uniq] + (1 - c.adam_beta2) * summed * summed
        table[uniq] -= self.lr / (1 - c.adam_beta1**steps) * mean / (np.sqrt(square / (1 - c.adam_beta2**steps)) + c.adam_eps)


def train_shard(users, items, u_rows, i_rows, feats, labels, w, cfg: ScorerConfig, lr: float, seed: int):
    """One epoch of mini-batch Adam over one shard's examples, in a seeded order.

    ``users``/``items`` are the shard's embedding tables (local row order) and
    ``feats`` the content vectors of ``items``; ``u_rows``/``i_rows`` give each
    example's local rows. Updates the arrays
    in place and returns the mean training loss.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    opt = Adam(cfg, lr)
    losses = []
    for start in range(0, len(order), cfg.batch_size):
        b = order[start : start + cfg.batch_size]
        ur, ir = u_rows[b], i_rows[b]
        loss, g, du, de = loss_and_grads(
            users[ur], items[ir], feats[ir], labels[b], w, cfg, rng,
            u_share=shares(ur).astype(users.dtype), e_share=shares(ir).astype(items.dtype),
        )
        opt.update_dense(w, g)
        opt.update_rows(users, "u", ur, du)
        opt.update_rows(items, "i", ir, de)
        losses.append(loss * len(b))
    return float(np.sum(losses) / max(len(labels), 1))
