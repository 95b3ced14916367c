"""The arithmetic of the towers on one mini-batch, as NumPy for use inside tasks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The towers' shape and the training settings.
CATEGORY_WIDTH = 8
HIDDEN_WIDTH = 64
EMBEDDING_WIDTH = 32
TEMPERATURE = 0.1
LEARNING_RATE = 1e-3
BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-8

# This far below the peak, odds vanish in rounding. Lower ones could be subnormal, which makes products very slow.
_MIN_LOGIT = -50.0
# The hidden layer is wider than a row's inputs and its embedding, so it is computed for this many rows at a time.
_ROWS_PER_CHUNK = 500


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix of doubles."""
    values = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


class Layers(NamedTuple):
    """A tower's weights: linear, ReLU, linear. Its input may start with a learned vector per category."""

    category_vectors: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    @classmethod
    def random(
        cls, features: int, categories: int, rng: np.random.Generator
    ) -> "Layers":
        """Starting weights, scaled by each layer's number of inputs."""
        width = CATEGORY_WIDTH if categories else 0

        def linear(outputs: int, inputs: int) -> list[np.ndarray]:
            return [
                rng.uniform(-1, 1, shape) / np.sqrt(inputs)
                for shape in ((outputs, inputs), outputs)
            ]

        vectors = rng.standard_normal((categories, width))
        return cls(
            vectors,
            *linear(HIDDEN_WIDTH, width + features),
            *linear(EMBEDDING_WIDTH, HIDDEN_WIDTH)
        )

    def _inputs(
        self, features: np.ndarray, codes: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The first layer's input, and the categories one-hot. Code -1 is an unknown category, with zero vector."""
        codes = np.full(len(features), -1) if codes is None else codes
        one_hot = (codes[:, None] == np.arange(len(self.category_vectors))).astype(
            np.float64
        )
        return np.hstack([one_hot @ self.category_vectors, features]), one_hot

    def embed(
        self, features: np.ndarray, codes: np.ndarray | None = None
    ) -> np.ndarray:
        """Embeddings that are equal to the last bit for equal rows, which a BLAS product does not promise."""
        embeddings = np.empty((len(features), len(self.b2)))
        for start in range(0, len(features), _ROWS_PER_CHUNK):
            some = slice(start, start + _ROWS_PER_CHUNK)
            inputs, _ = self._inputs(
                features[some], None if codes is None else codes[some]
            )
            hidden = np.maximum(np.einsum("ri,hi->rh", inputs, self.w1) + self.b1, 0.0)
            embeddings[some] = np.einsum("rh,eh->re", hidden, self.w2) + self.b2
        return embeddings

    def forward(
        self, features: np.ndarray, codes: np.ndarray | None = None
    ) -> tuple[np.ndarray, Callable]:
        """Embeddings, and a function from a gradient with respect to them to that with respect to the weights."""
        inputs, one_hot = self._inputs(features, codes)
        hidden = np.maximum(inputs @ self.w1.T + self.b1, 0.0)

        def backward(d_out: np.ndarray) -> "Layers":
            d_hidden = (d_out @ self.w2) * (hidden > 0)
            d_vectors = (
                one_hot.T @ d_hidden @ self.w1[:, : self.category_vectors.shape[1]]
            )
            return Layers(
                d_vectors,
                d_hidden.T @ inputs,
                d_hidden.sum(0),
                d_out.T @ hidden,
                d_out.sum(0),
            )

        return hidden @ self.w2.T + self.b2, backward


def flatten(towers: Sequence[Layers]) -> np.ndarray:
    """All weights as one vector."""
    return np.concatenate([weights.ravel() for layers in towers for weights in layers])


def unflatten(vector: np.ndarray, like: Sequence[Layers]) -> list[Layers]:
    """The inverse of :func:`flatten` for towers shaped ``like`` these."""
    pieces = iter(
        np.split(
            vector, np.cumsum([weights.size for layers in like for weights in layers])
        )
    )
    return [
        Layers(*(next(pieces).reshape(weights.shape) for weights in layers))
        for layers in like
    ]


def softmax_loss(
    users: np.ndarray,
    items: np.ndarray,
    item_codes: np.ndarray,
    log_q: np.ndarray,
    temperature: float = TEMPERATURE,
) -> tuple:
    """In-batch softmax: the summed loss of picking each row's own item, and its gradients for both embeddings.

    Subtracting ``log_q`` undoes the surplus of popular items among the negatives, and other rows with a row's own
    item are no negatives for it.
    """
    logits = (users / temperature) @ items.T
    logits -= log_q
    own = logits.diagonal().copy()
    np.copyto(logits, -np.inf, where=item_codes[:, None] == item_codes)
    np.fill_diagonal(logits, own)
    peak = logits.max(axis=1, keepdims=True)
    logits -= peak
    # The square matrix is reused throughout: allocating it costs more than the arithmetic.
    odds = np.exp(np.maximum(logits, _MIN_LOGIT, out=logits), out=logits)
    mass = odds.sum(axis=1, keepdims=True)
    d_users = odds @ items / mass - items
    d_items = odds.T @ (users / mass) - users
    return (
        float((np.log(mass) + peak - own[:, None]).sum()),
        d_users / temperature,
        d_items / temperature,
    )


def pointwise_loss(users: np.ndarray, items: np.ndarray, labels: np.ndarray) -> tuple:
    """Summed binary cross-entropy of each row's own dot product, and its gradients for both embeddings."""
    logits = (users * items).sum(axis=1)
    softplus = np.logaddexp(0.0, logits)
    error = (np.exp(logits - softplus) - labels)[:, None]
    return float((softplus - labels * logits).sum()), error * items, error * users


class Adam(NamedTuple):
    """Weights with the moments of their gradients (Kingma and Ba, 2015)."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    steps: float

    @classmethod
    def start(cls, weights: np.ndarray) -> "Adam":
        """The state before the first update."""
        return cls(weights, np.zeros_like(weights), np.zeros_like(weights), 0)

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "Adam":
        """The inverse of :meth:`as_vector`."""
        return cls(*np.split(vector[:-1], 3), vector[-1])

    def as_vector(self) -> np.ndarray:
        """The whole state as one vector, which can be averaged with others."""
        return np.hstack(self)

    def update(self, gradient: np.ndarray) -> "Adam":
        """The state after one step."""
        steps = self.steps + 1
        mean = BETA1 * self.mean + (1 - BETA1) * gradient
        square = BETA2 * self.square + (1 - BETA2) * gradient**2
        stride = (
            LEARNING_RATE
            * (mean / (1 - BETA1**steps))
            / (np.sqrt(square / (1 - BETA2**steps)) + EPSILON)
        )
        return Adam(self.weights - stride, mean, square, steps)
