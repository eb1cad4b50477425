"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

Each passage is encoded as h = tanh(x E). Its attention weight is the softmax, within its text, of
(tanh(h V) * sigmoid(h U)) w. A logistic unit scores the attention-weighted sum of the encodings.
Labels are per text; the model learns which passages are relevant.
"""

from typing import NamedTuple

import numpy as np

from cratebook.llm.passages import Bags
from cratebook.llm.words import lengths_to_offsets

_ENCODING_WIDTH, _ATTENTION_WIDTH = 32, 16
_BATCH_SIZE = 48
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05
# Adam's decay rates for the first and second moments of the gradient (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class Activations(NamedTuple):
    """Forward pass outputs: `pooled` and `scores` are per text, the rest are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Weights of the gated attention network."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> "GatedAttention":
        """Initialize random weights with a zero output layer, so every text scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        return cls(
            encoder=init_weights(n_features, _ENCODING_WIDTH),
            encoder_bias=np.zeros(_ENCODING_WIDTH, np.float32),
            content=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
            gate=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
            attention=init_weights(_ATTENTION_WIDTH),
            output=np.zeros(_ENCODING_WIDTH, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, steps: int, seed: int
    ) -> "GatedAttention":
        """Minimize cross entropy on binary `labels` with AdamW, using random batches of texts."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(bags.features.shape[1], rng)
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(param) for param in model] for _ in range(2)
        )
        for step in range(1, steps + 1 if len(labels) else 0):
            batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
            grads = model.gradients(bags.take(batch_idx), labels[batch_idx])
            lr = _LEARNING_RATE * (1 - (step - 1) / steps)
            for weights, grad, exp_avg, exp_avg_sq in zip(
                model, grads, exp_avgs, exp_avg_sqs
            ):
                exp_avg += (1 - _MEAN_DECAY) * (grad - exp_avg)
                exp_avg_sq += (1 - _SQUARE_DECAY) * (grad**2 - exp_avg_sq)
                denom = np.sqrt(exp_avg_sq / (1 - _SQUARE_DECAY**step)) + 1e-8
                weights -= lr * (
                    exp_avg / (1 - _MEAN_DECAY**step) / denom + _WEIGHT_DECAY * weights
                )
        return model

    def forward(self, bags: Bags) -> Activations:
        """Run the forward pass. Every text must have at least one passage."""
        starts = lengths_to_offsets(bags.sizes)[:-1]
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gates = _sigmoid(encoded @ self.gate)
        logits = (content * gates) @ self.attention
        exp_logits = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), bags.sizes)
        )
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, starts), bags.sizes
        )
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, content, gates, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> "GatedAttention":
        """Compute the gradient of the mean cross entropy with respect to each weight."""
        encoded, content, gates, attention, pooled, scores = self.forward(bags)
        d_logit = (scores - labels.astype(scores.dtype)) / len(labels)
        d_passage = attention * np.repeat(d_logit, bags.sizes)
        d_attn_logit = d_passage * (
            encoded @ self.output - np.repeat(pooled @ self.output, bags.sizes)
        )
        d_gated = np.outer(d_attn_logit, self.attention) * gates
        d_content = d_gated * (1 - content**2)
        d_gate = d_gated * content * (1 - gates)
        d_encoded = d_content @ self.content.T + d_gate @ self.gate.T
        d_encoded = (d_encoded + np.outer(d_passage, self.output)) * (1 - encoded**2)
        return GatedAttention(
            encoder=bags.features.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_attn_logit @ (content * gates),
            output=d_logit @ pooled,
            output_bias=d_logit.sum(keepdims=True),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
