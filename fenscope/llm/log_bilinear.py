"""Log-bilinear language model (Mnih and Hinton 2007), trained with noise-contrastive estimation (Mnih and Teh 2012).

The model predicts the next token from a fixed vocabulary. Each context token's embedding is multiplied by a
position-specific matrix, and the results are summed into a predicted embedding. A token's logit is the dot
product of that with its output embedding, plus a bias. Token 0 marks the end of a text and also left-pads contexts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from fenscope.llm.training import Adagrad

END_TOKEN_ID = 0

# Tokens in a group share noise samples, so the noise logits can be computed with a matrix multiplication.
_TOKENS_PER_GROUP = 16
_TOKENS_PER_STEP = 2048
_MIN_STEPS = 64
_MAX_MATMUL_CELLS = 1 << 16

# Logits up to this magnitude can be exponentiated in float32 without overflow.
_MAX_LOGIT = 60


def get_context_windows(
    token_ids: np.ndarray, positions: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the ``window_size`` tokens before each position, nearest first. Texts must end with ``END_TOKEN_ID``."""
    windows = token_ids.take(
        positions[:, None] - np.arange(1, window_size + 1), mode="wrap"
    ).astype(np.intp)
    for distance in range(1, window_size):
        windows[:, distance] *= windows[:, distance - 1] != END_TOKEN_ID
    return windows


def _scatter_add_rows(
    target: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to ``target[row_indices]``, summing repeats. ``np.add.at`` is much slower on unpickled arrays."""
    flat_indices = row_indices.reshape(-1, 1) * target[0].size + np.arange(
        target[0].size
    )
    target += np.bincount(flat_indices.ravel(), values.ravel(), target.size).reshape(
        target.shape
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class LogBilinearNetwork:
    """A log-bilinear model with a flat ``weights`` vector and the corpus unigram distribution as its ``prior``.

    The prior serves as both the noise distribution and a fixed bias term, so an untrained
    network is equivalent to the unigram model.
    """

    prior: np.ndarray
    context: int
    dimensions: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, prior: np.ndarray, context: int, dimensions: int
    ) -> LogBilinearNetwork:
        """Initialise a network with small random input embeddings and context matrices that average them."""
        num_weights = len(prior) * (2 * dimensions + 1) + context * dimensions**2
        network = cls(prior, context, dimensions, np.zeros(num_weights, np.float32))
        input_embeddings, context_weights, _, _ = network.layers()
        input_embeddings[:] = np.random.default_rng(0).normal(
            0, 0.1, input_embeddings.shape
        )
        context_weights[:] = np.tile(np.eye(dimensions), (context, 1)) / context
        return network

    def layers(self, vector: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Split ``vector`` (default: weights) into input embedding, context matrix, output embedding and bias views."""
        vector = self.weights if vector is None else vector
        vocab_size = len(self.prior)
        rows = vector[:-vocab_size].reshape(-1, self.dimensions)
        return (
            rows[:vocab_size],
            rows[vocab_size:-vocab_size],
            rows[-vocab_size:],
            vector[-vocab_size:],
        )

    def log_probabilities(
        self, context_ids: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context, normalised over the full vocabulary."""
        input_embeddings, context_weights, output_embeddings, biases = self.layers()
        predicted = (
            input_embeddings.take(context_ids, axis=0).reshape(
                len(context_ids), len(context_weights)
            )
            @ context_weights
        )
        logit_bound = (
            np.linalg.norm(predicted, axis=1)
            * np.linalg.norm(output_embeddings, axis=1).max()
        )
        predicted *= (_MAX_LOGIT / np.maximum(logit_bound, _MAX_LOGIT))[:, None]
        total_biases = biases + np.log(self.prior)
        exp_biases = np.exp(total_biases).astype(np.float32)
        output_matrix = np.ascontiguousarray(output_embeddings.T)
        normalizers = np.empty(len(targets))
        chunk_size = max(_MAX_MATMUL_CELLS // len(exp_biases), 16)
        for start in range(0, len(targets), chunk_size):
            logits = predicted[start : start + chunk_size] @ output_matrix
            normalizers[start : start + chunk_size] = (
                np.exp(logits, out=logits) @ exp_biases
            )
        return (
            np.einsum("td,td->t", predicted, output_embeddings.take(targets, axis=0))
            + total_biases[targets]
            - np.log(normalizers)
        )

    def gradient(
        self,
        context_ids: np.ndarray,
        targets: np.ndarray,
        noise_ids: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the NCE loss for ``targets`` against ``noise_ids``, weighted by ``counts``.

        ``context_ids`` has one row per token; the other arguments have one row per token group.
        """
        input_embeddings, context_weights, output_embeddings, biases = self.layers()
        context_embeddings = input_embeddings.take(context_ids, axis=0).reshape(
            targets.size, len(context_weights)
        )
        predicted = (context_embeddings @ context_weights).reshape(
            *targets.shape, self.dimensions
        )
        target_embeddings = output_embeddings.take(targets, axis=0)
        noise_embeddings = output_embeddings.take(noise_ids, axis=0)
        nce_biases = biases - float(np.log(noise_ids.shape[1]))
        grad_target_logits = counts * (
            _sigmoid(
                np.einsum("gtd,gtd->gt", predicted, target_embeddings)
                + nce_biases[targets]
            )
            - 1
        )
        grad_noise_logits = counts[..., None] * _sigmoid(
            predicted @ noise_embeddings.mT + nce_biases[noise_ids][:, None]
        )
        grad_predicted = (
            grad_target_logits[..., None] * target_embeddings
            + grad_noise_logits @ noise_embeddings
        ).reshape(targets.size, self.dimensions)

        gradient = np.zeros_like(self.weights)
        grad_inputs, grad_context_weights, grad_outputs, grad_biases = self.layers(
            gradient
        )
        _scatter_add_rows(grad_inputs, context_ids, grad_predicted @ context_weights.T)
        grad_context_weights[:] = context_embeddings.T @ grad_predicted
        _scatter_add_rows(
            grad_outputs, targets, grad_target_logits[..., None] * predicted
        )
        _scatter_add_rows(grad_outputs, noise_ids, grad_noise_logits.mT @ predicted)
        _scatter_add_rows(grad_biases, targets, grad_target_logits)
        _scatter_add_rows(grad_biases, noise_ids, grad_noise_logits.sum(axis=1))
        return gradient

    def trained(
        self,
        token_ids: np.ndarray,
        counts: np.ndarray,
        noise_samples: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> LogBilinearNetwork:
        """Return a copy of the network trained for one shuffled epoch on ``token_ids``, weighted by ``counts``."""
        network = replace(self, weights=self.weights.copy())
        optimizer = Adagrad(network.weights, learning_rate, damping=1.0)
        permutation = rng.permutation(len(token_ids))
        num_groups = (
            int(
                np.clip(
                    len(token_ids) // _MIN_STEPS, _TOKENS_PER_GROUP, _TOKENS_PER_STEP
                )
            )
            // _TOKENS_PER_GROUP
        )
        noise_cdf = np.cumsum(self.prior)[:-1]
        for start in range(0, len(token_ids), num_groups * _TOKENS_PER_GROUP):
            batch_indices = start + np.arange(num_groups * _TOKENS_PER_GROUP).reshape(
                num_groups, -1
            )
            positions = permutation.take(batch_indices, mode="wrap")
            context_ids = get_context_windows(
                token_ids, positions.ravel(), self.context
            )
            noise_ids = np.searchsorted(
                noise_cdf, rng.random((num_groups, noise_samples))
            )
            sample_weights = counts[positions] * (batch_indices < len(token_ids))
            optimizer.step(
                network.gradient(
                    context_ids,
                    token_ids[positions].astype(np.intp),
                    noise_ids,
                    sample_weights,
                )
            )
        return network
