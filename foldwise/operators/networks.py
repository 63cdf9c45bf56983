"""NumPy kernels for small feed-forward networks, run inside Spark tasks.

A network is a list of dense layers with bias; ``relu[i]`` says whether layer
``i`` (all but the last) is followed by ReLU.  Losses take the raw output:
``bce`` (one logit, mean binary cross-entropy), ``mse`` (linear output, mean
squared error) and ``softmax`` (one logit per class, mean cross-entropy).
Optimisers: plain SGD, SGD with momentum (``v <- mu v + g; w <- w - lr v``)
and Adam with bias correction.

These are per-task helpers: Spark decides which rows and which model a task
sees (see ``foldwise.operators.training``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass(frozen=True)
class NetSpec:
    """Architecture and training settings of one network."""

    layers: tuple[int, ...]
    relu: tuple[bool, ...] | None = None
    loss: str = "bce"
    optimizer: str = "sgd"
    lr: float = 0.01
    momentum: float = 0.0
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    batch_size: int | None = 32
    epochs: int = 20
    seed: int = 0
    extra: dict = field(default_factory=dict, hash=False, compare=False)

    def activations(self) -> tuple[bool, ...]:
        return self.relu if self.relu is not None else tuple([True] * (len(self.layers) - 2))


def init_params(spec: NetSpec) -> list[np.ndarray]:
    """Weights and biases uniform in +-1/sqrt(fan_in), from the spec's seed."""
    if isinstance(spec, ConvSpec):
        return conv_init(spec)
    rng = np.random.default_rng(spec.seed)
    params = []
    for fan_in, fan_out in zip(spec.layers[:-1], spec.layers[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        params.append(rng.uniform(-bound, bound, size=(fan_in, fan_out)))
        params.append(rng.uniform(-bound, bound, size=fan_out))
    return params


def forward(spec: NetSpec, params: list[np.ndarray], x: np.ndarray, keep: bool = False):
    if isinstance(spec, ConvSpec):
        return conv_forward(spec, params, x, keep)
    acts = spec.activations()
    h = x
    cache = [h]
    n_layers = len(params) // 2
    for i in range(n_layers):
        z = h @ params[2 * i] + params[2 * i + 1]
        if i < n_layers - 1 and acts[i]:
            h = np.maximum(z, 0.0)
        else:
            h = z
        if keep:
            cache.append(h)
    return (h, cache) if keep else h


def loss_value(spec: NetSpec, out: np.ndarray, y: np.ndarray) -> float:
    """Mean loss of raw outputs ``out`` against targets ``y``."""
    if spec.loss == "bce":
        z = out[:, 0]
        return float(np.mean(np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z)))))
    if spec.loss == "mse":
        return float(np.mean((out[:, 0] - y) ** 2))
    m = out.max(axis=1, keepdims=True)
    lse = (m + np.log(np.exp(out - m).sum(axis=1, keepdims=True)))[:, 0]
    return float(np.mean(lse - out[np.arange(len(y)), y.astype(int)]))


def _out_grad(spec: NetSpec, out: np.ndarray, y: np.ndarray) -> np.ndarray:
    n = len(y)
    if spec.loss == "bce":
        z = out[:, 0]
        return ((1.0 / (1.0 + np.exp(-z)) - y) / n)[:, None]
    if spec.loss == "mse":
        return (2.0 * (out[:, 0] - y) / n)[:, None]
    e = np.exp(out - out.max(axis=1, keepdims=True))
    p = e / e.sum(axis=1, keepdims=True)
    p[np.arange(n), y.astype(int)] -= 1.0
    return p / n


def gradients(spec: NetSpec, params: list[np.ndarray], x: np.ndarray, y: np.ndarray):
    """Mean loss and its gradient for every parameter (backpropagation)."""
    if isinstance(spec, ConvSpec):
        return conv_gradients(spec, params, x, y)
    acts = spec.activations()
    out, cache = forward(spec, params, x, keep=True)
    delta = _out_grad(spec, out, y)
    n_layers = len(params) // 2
    grads = [None] * len(params)
    for i in reversed(range(n_layers)):
        grads[2 * i] = cache[i].T @ delta
        grads[2 * i + 1] = delta.sum(axis=0)
        if i > 0:
            delta = delta @ params[2 * i].T
            if acts[i - 1]:
                delta = delta * (cache[i] > 0)
    return loss_value(spec, out, y), grads


def init_state(spec: NetSpec, params: list[np.ndarray]) -> dict:
    state = {"t": 0}
    if spec.optimizer in ("momentum", "sgd_momentum") or (spec.optimizer == "sgd" and spec.momentum):
        state["v"] = [np.zeros_like(p) for p in params]
    if spec.optimizer == "adam":
        state["m"] = [np.zeros_like(p) for p in params]
        state["v"] = [np.zeros_like(p) for p in params]
    return state


def apply_step(spec: NetSpec, params: list[np.ndarray], grads: list[np.ndarray], state: dict) -> None:
    """Update ``params`` in place with the spec's optimiser."""
    state["t"] += 1
    if spec.optimizer == "adam":
        t = state["t"]
        for i, g in enumerate(grads):
            state["m"][i] = spec.beta1 * state["m"][i] + (1 - spec.beta1) * g
            state["v"][i] = spec.beta2 * state["v"][i] + (1 - spec.beta2) * g * g
            mhat = state["m"][i] / (1 - spec.beta1 ** t)
            vhat = state["v"][i] / (1 - spec.beta2 ** t)
            params[i] -= spec.lr * mhat / (np.sqrt(vhat) + spec.eps)
    elif "v" in state:
        for i, g in enumerate(grads):
            state["v"][i] = spec.momentum * state["v"][i] + g
            params[i] -= spec.lr * state["v"][i]
    else:
        for i, g in enumerate(grads):
            params[i] -= spec.lr * g


def splitmix(values: np.ndarray) -> np.ndarray:
    """A 64-bit mixing hash (SplitMix64 finaliser) of unsigned integers."""
    z = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def epoch_order(row_ids: np.ndarray, seed: int, epoch: int) -> np.ndarray:
    """Row order of an epoch: by a hash of (seed, epoch, row_id), then row_id,
    so it depends on ids only, never on how rows were partitioned."""
    with np.errstate(over="ignore"):
        salt = splitmix(np.array([seed * 1_000_003 + epoch], dtype=np.uint64))[0]
        keys = splitmix(row_ids.astype(np.uint64) ^ salt)
    return np.lexsort((row_ids, keys))


def forward_chunked(spec: NetSpec, params: list[np.ndarray], x: np.ndarray, chunk: int = 1024) -> np.ndarray:
    """Outputs for many rows in bounded chunks (activations of a convolution
    over a whole set would not fit in memory)."""
    if len(x) <= chunk:
        return forward(spec, params, x)
    return np.concatenate([forward(spec, params, x[s:s + chunk]) for s in range(0, len(x), chunk)])


def run_epochs(spec: NetSpec, params: list[np.ndarray], state: dict, x: np.ndarray, y: np.ndarray,
               row_ids: np.ndarray, first_epoch: int, n_epochs: int, evals: dict | None = None,
               history: list | None = None):
    """Train ``n_epochs`` epochs of mini-batch (or full-batch) descent; after
    each, record the whole-set mean loss of every set in ``evals``."""
    n = len(y)
    for e in range(first_epoch, first_epoch + n_epochs):
        if spec.batch_size is None or spec.batch_size >= n:
            _, g = gradients(spec, params, x, y)
            apply_step(spec, params, g, state)
        else:
            order = epoch_order(row_ids, spec.seed, e)
            with np.errstate(over="ignore", invalid="ignore"):
                for s in range(0, n, spec.batch_size):
                    idx = order[s:s + spec.batch_size]
                    _, g = gradients(spec, params, x[idx], y[idx])
                    apply_step(spec, params, g, state)
        if evals is not None and history is not None:
            with np.errstate(over="ignore", invalid="ignore"):
                for name, (ex, ey) in evals.items():
                    history.append((e, name, loss_value(spec, forward_chunked(spec, params, ex), ey)))
    return params, state


def flatten(params: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def unflatten(spec: NetSpec, flat: np.ndarray) -> list[np.ndarray]:
    out, pos = [], 0
    for shape in param_shapes(spec):
        size = int(np.prod(shape))
        out.append(flat[pos:pos + size].reshape(shape).copy())
        pos += size
    return out


# --------------------------------------------------------------------------
# Convolutional classifier: 3x3 convolutions with padding 1 and ReLU, no
# pooling, then dense layers; one channel in.

@dataclass(frozen=True)
class ConvSpec(NetSpec):
    """``channels`` of the 3x3 convolutions (input first), image size, and
    the dense ``layers`` after flattening (first entry = channels x h x w)."""

    channels: tuple[int, ...] = (1, 32, 64)
    height: int = 16
    width: int = 16


def conv_spec(height: int, width: int, channels=(1, 32, 64), hidden: int = 128, **kw) -> ConvSpec:
    flat = channels[-1] * height * width
    return ConvSpec(layers=(flat, hidden, 1), channels=tuple(channels), height=height, width=width, **kw)


def _im2col(x: np.ndarray) -> np.ndarray:
    """(n, c, h, w) -> (n*h*w, c*9) patches of the zero-padded input."""
    n, c, h, w = x.shape
    xp = np.pad(x, ((0, 0), (0, 0), (1, 1), (1, 1)))
    win = np.lib.stride_tricks.sliding_window_view(xp, (3, 3), axis=(2, 3))  # n, c, h, w, 3, 3
    return win.transpose(0, 2, 3, 1, 4, 5).reshape(n * h * w, c * 9)


def _col2im(cols: np.ndarray, shape) -> np.ndarray:
    n, c, h, w = shape
    g = cols.reshape(n, h, w, c, 3, 3)
    out = np.zeros((n, c, h + 2, w + 2), dtype=cols.dtype)
    for i in range(3):
        for j in range(3):
            out[:, :, i:i + h, j:j + w] += g[:, :, :, :, i, j].transpose(0, 3, 1, 2)
    return out[:, :, 1:-1, 1:-1]


def conv_init(spec: ConvSpec) -> list[np.ndarray]:
    rng = np.random.default_rng(spec.seed)
    params = []
    for c_in, c_out in zip(spec.channels[:-1], spec.channels[1:]):
        bound = 1.0 / np.sqrt(c_in * 9)
        params.append(rng.uniform(-bound, bound, size=(c_out, c_in * 9)))
        params.append(rng.uniform(-bound, bound, size=c_out))
    dense = NetSpec(layers=spec.layers, seed=spec.seed + 1)
    return params + init_params(dense)


def conv_forward(spec: ConvSpec, params, x: np.ndarray, keep: bool = False):
    """Forward pass in single precision (the convolutions dominate the cost);
    outputs and gradients are returned in double."""
    n = len(x)
    params = [p.astype(np.float32) for p in params]
    h = x.astype(np.float32).reshape(n, spec.channels[0], spec.height, spec.width)
    cache = []
    n_conv = len(spec.channels) - 1
    for i in range(n_conv):
        cols = _im2col(h)
        z = cols @ params[2 * i].T + params[2 * i + 1]
        a = np.maximum(z, 0.0)
        if keep:
            cache.append((cols, z, h.shape))
        h = a.reshape(n, spec.height, spec.width, -1).transpose(0, 3, 1, 2)
    flat = h.reshape(n, -1)
    dense = NetSpec(layers=spec.layers, loss=spec.loss)
    out = forward(dense, params[2 * n_conv:], flat, keep=keep)
    if keep:
        return out[0].astype(np.float64), (cache, out[1])
    return out.astype(np.float64)


def conv_gradients(spec: ConvSpec, params, x: np.ndarray, y: np.ndarray):
    n = len(x)
    n_conv = len(spec.channels) - 1
    out, (cache, dense_cache) = conv_forward(spec, params, x, keep=True)
    dense = NetSpec(layers=spec.layers, loss=spec.loss)
    params = [p.astype(np.float32) for p in params]
    dparams = params[2 * n_conv:]
    delta = _out_grad(dense, out, y).astype(np.float32)
    grads_dense = [None] * len(dparams)
    n_layers = len(dparams) // 2
    for i in reversed(range(n_layers)):
        grads_dense[2 * i] = dense_cache[i].T @ delta
        grads_dense[2 * i + 1] = delta.sum(axis=0)
        delta = delta @ dparams[2 * i].T
        if i > 0:
            delta = delta * (dense_cache[i] > 0)
    # delta is now the gradient of the flattened conv output (after ReLU)
    g = delta.reshape(n, spec.channels[-1], spec.height, spec.width)
    grads_conv = [None] * (2 * n_conv)
    for i in reversed(range(n_conv)):
        cols, z, in_shape = cache[i]
        dz = g.transpose(0, 2, 3, 1).reshape(-1, spec.channels[i + 1]) * (z > 0)
        grads_conv[2 * i] = dz.T @ cols
        grads_conv[2 * i + 1] = dz.sum(axis=0)
        if i > 0:
            g = _col2im(dz @ params[2 * i], in_shape)
    return loss_value(dense, out, y), [g.astype(np.float64) for g in grads_conv + grads_dense]


def param_shapes(spec: NetSpec) -> list[tuple[int, ...]]:
    shapes = []
    if isinstance(spec, ConvSpec):
        for c_in, c_out in zip(spec.channels[:-1], spec.channels[1:]):
            shapes += [(c_out, c_in * 9), (c_out,)]
    for fan_in, fan_out in zip(spec.layers[:-1], spec.layers[1:]):
        shapes += [(fan_in, fan_out), (fan_out,)]
    return shapes
