"""A bidirectional GRU (Cho et al. 2014) that classifies every byte in a batch of windows.

Arrays are laid out as (time, direction, feature, window), so one time step for both directions and all windows takes
a few matrix multiplications. The backward direction processes the windows in reverse.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8. It pads short windows and is masked out in both training and pooling.
PADDING = 0xFF


class Network(NamedTuple):
    """The network weights, or their gradients. Gates are stacked in the order reset, update, candidate."""

    embedding: np.ndarray
    input_weights: np.ndarray
    state_weights: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls,
        num_labels: int,
        hidden_size: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> "Network":
        embedding = rng.normal(0, 0.5, (256, embedding_dim))
        # Initialize one feature to a constant for all bytes so that it acts as the gate bias.
        embedding[:, 0] = 1
        shapes = (
            (2, 3 * hidden_size, embedding_dim),
            (2, 3 * hidden_size, hidden_size),
            (2, num_labels, hidden_size),
        )
        matrices = [rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape) for shape in shapes]
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (embedding, *matrices, np.zeros((num_labels, 1)))
            )
        )


def predict(
    network: Network, windows: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return label probabilities (time, label, window) for input bytes (time, window).

    If `cache` is given, each step's activations are appended to it for backpropagation.
    """
    seq_len, batch_size = windows.shape
    hidden_size = network.state_weights.shape[-1]
    state = np.zeros((2, hidden_size, batch_size), network.embedding.dtype)
    direction_logits = np.empty(
        (seq_len, 2, len(network.output_bias), batch_size), state.dtype
    )
    for step, byte_ids in enumerate(_stack_bidirectional(windows).astype(np.intp)):
        embedded = network.embedding.take(byte_ids, axis=0)
        input_proj = network.input_weights @ embedded.swapaxes(1, 2)
        state_proj = network.state_weights @ state
        gates = _scaled_sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        candidate = gates[:, :hidden_size] * state_proj[:, 2 * hidden_size :]
        candidate += input_proj[:, 2 * hidden_size :]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= gates[:, hidden_size:]
        state += candidate
        np.matmul(network.output_weights, state, out=direction_logits[step])
        if cache is not None:
            cache.append(
                (
                    embedded,
                    prev_state,
                    state_proj[:, 2 * hidden_size :],
                    gates,
                    candidate,
                    state,
                )
            )
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.output_bias
    logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits, out=logits)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def loss_and_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Compute the cross-entropy loss and its gradients using backpropagation through time.

    The loss is averaged within each window, then across windows.
    """
    cache = []
    errors = predict(network, windows, cache)
    window_indices = np.arange(len(labels))
    hidden_size = network.state_weights.shape[-1]
    is_text = windows != PADDING
    loss_weights = (is_text / (is_text.sum(axis=0) * len(labels))).astype(errors.dtype)
    loss = -float(
        (loss_weights * np.log(errors[:, labels, window_indices] + 1e-30)).sum()
    )
    errors[:, labels, window_indices] -= 1
    errors *= loss_weights[:, None]

    d_input, d_recurrent, d_output = map(np.zeros_like, network[1:4])
    d_embedded, d_state = [], 0
    for d_logits, (embedded, prev_state, state_proj, gates, candidate, state) in zip(
        _stack_bidirectional(errors)[::-1], cache[::-1]
    ):
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        d_output += d_logits @ state.swapaxes(1, 2)
        d_state = d_state + network.output_weights.swapaxes(1, 2) @ d_logits
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_gates = np.concatenate(
            [d_candidate * state_proj, d_state * (prev_state - candidate)], axis=1
        )
        d_gates *= 2 * gates * (1 - gates)
        d_input_proj = np.concatenate([d_gates, d_candidate], axis=1)
        d_state_proj = np.concatenate([d_gates, d_candidate * reset], axis=1)
        d_input += d_input_proj @ embedded
        d_recurrent += d_state_proj @ prev_state.swapaxes(1, 2)
        d_embedded.append(network.input_weights.swapaxes(1, 2) @ d_input_proj)
        d_state = d_state * update + network.state_weights.swapaxes(1, 2) @ d_state_proj

    byte_ids = _stack_bidirectional(windows).ravel()
    feature_grads = np.moveaxis(np.stack(d_embedded[::-1]), 2, 0)
    d_embedding = np.stack(
        [np.bincount(byte_ids, grad.ravel(), 256) for grad in feature_grads], axis=1
    )
    return loss, Network(
        d_embedding, d_input, d_recurrent, d_output, errors.sum(axis=(0, 2))[:, None]
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train `network` in place with one Adam step (Kingma and Ba 2015) per learning rate.

    Gradients are clipped to a global norm of 1.
    """
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, (windows, labels)) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        gradients = loss_and_gradients(network, windows, labels)[1]
        norm = max(
            1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * (np.square(gradient / norm) - second_moment)
            weights -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _scaled_sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute sigmoid(2 * values) in place, using tanh to avoid overflow."""
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values
