"""A small BiLSTM-CRF sequence tagger that assigns a tag to every symbol.

Equal-length sequences are processed as a batch. Sequence arrays have time as the first axis and batch as the last.
The two LSTM directions are stacked so that a single matrix multiplication advances both.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_MOMENT_DECAYS = 0.9, 0.99
_MAX_GRADIENT_NORM = 5.0


class Tagger(NamedTuple):
    """Model weights. `cells` maps the embedding, previous hidden state and bias to the candidate and three gates."""

    embeddings: np.ndarray  # (feature, symbol)
    cells: np.ndarray  # (direction, 4 * hidden, feature + hidden + 1)
    outputs: np.ndarray  # (direction, tag, hidden + 1)
    transitions: np.ndarray  # (tag, next tag)

    @classmethod
    def untrained(
        cls,
        symbol_classes: np.ndarray,
        tag_cnt: int,
        hidden_size: int,
        rng: np.random.Generator,
    ) -> "Tagger":
        """Initialise a tagger. Embeddings start equal within a class, so unseen symbols behave like their class."""
        feature_cnt = symbol_classes.max() + 1
        embeddings = 2 * np.eye(feature_cnt)[:, symbol_classes]
        cells = rng.normal(0, 0.2, (2, 4 * hidden_size, feature_cnt + hidden_size + 1))
        cells[:, 2 * hidden_size : 3 * hidden_size, -1] = (
            1  # Bias the forget gates to start open.
        )
        outputs = rng.normal(0, 0.2, (2, tag_cnt, hidden_size + 1))
        return cls(
            *(
                np.float32(param)
                for param in (embeddings, cells, outputs, 2 * np.eye(tag_cnt))
            )
        )

    @property
    def width(self) -> int:
        return self.outputs.shape[2] - 1

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return emission scores with shape (time, tag, batch)."""
        (seq_len, batch_size), feature_cnt = symbols.shape, len(self.embeddings)
        embedded = self.embeddings.take(symbols, axis=1)
        inputs = np.zeros((2, self.cells.shape[2], batch_size), np.float32)
        inputs[:, -1] = 1
        gates = np.empty((2, 4 * self.width, batch_size), np.float32)
        cell_state = np.zeros((2, self.width, batch_size), np.float32)
        scores = np.empty((seq_len, 2, len(self.transitions), batch_size), np.float32)
        for t in range(seq_len):
            inputs[0, :feature_cnt], inputs[1, :feature_cnt] = (
                embedded[:, t],
                embedded[:, ~t],
            )
            self._step(inputs, cell_state, gates, cell_state, inputs[:, feature_cnt:-1])
            np.matmul(self.outputs, inputs[:, feature_cnt:], out=scores[t])
        return scores[:, 0] + scores[::-1, 1]

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> "Tagger":
        """Return a tagger trained with one Adam step per batch of symbols and gold tags.

        Every other sequence starts from the previous batch's final cell state, so that the network generalises to
        sequences longer than those it is trained on.
        """
        tagger, cell_state = self, 0
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self] for _ in range(2)
        )
        for step, ((symbols, tags), learning_rate) in enumerate(
            zip(batches, learning_rates), 1
        ):
            _, gradients, cell_state = tagger.loss_and_gradients(
                symbols, tags, cell_state
            )
            cell_state[..., ::2] = 0
            norm = np.sqrt(sum(np.square(grad).sum() for grad in gradients))
            updated_params = []
            for param, gradient, first_moment, second_moment in zip(
                tagger, gradients, first_moments, second_moments
            ):
                gradient = gradient / max(1, norm / _MAX_GRADIENT_NORM)
                for moment, value, decay in zip(
                    (first_moment, second_moment),
                    (gradient, gradient**2),
                    _MOMENT_DECAYS,
                ):
                    moment += (value - moment) * ((1 - decay) / (1 - decay**step))
                updated_params.append(
                    param
                    - float(learning_rate)
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-6)
                )
            tagger = Tagger(*updated_params)
        return tagger

    def loss_and_gradients(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        initial_cell_state: np.ndarray | float = 0,
    ) -> tuple[float, "Tagger", np.ndarray]:
        """Return the mean negative log-likelihood of the gold tags, its weight gradients and the final cell state."""
        (seq_len, batch_size), feature_cnt, hidden_size = (
            symbols.shape,
            len(self.embeddings),
            self.width,
        )
        bidir_symbols = np.stack([symbols, symbols[::-1]], axis=1)
        inputs = np.zeros(
            (seq_len + 1, 2, self.cells.shape[2], batch_size), self.cells.dtype
        )
        inputs[:-1, :, :feature_cnt] = self.embeddings.take(
            bidir_symbols, axis=1
        ).transpose(1, 2, 0, 3)
        inputs[:, :, -1] = 1
        gates = np.empty((seq_len, 2, 4 * hidden_size, batch_size), inputs.dtype)
        cell_states = np.empty((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
        cell_states[0] = initial_cell_state
        for t in range(seq_len):
            hidden_state = inputs[t + 1, :, feature_cnt:-1]
            self._step(
                inputs[t], cell_states[t], gates[t], cell_states[t + 1], hidden_state
            )

        hidden_states = inputs[1:, :, feature_cnt:]
        scores = self.outputs @ hidden_states
        loss, d_scores, d_transitions = _crf_gradients(
            scores[:, 0] + scores[::-1, 1], self.transitions, tags
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_gates = self._back_through_time(
            self.outputs[..., :-1].mT @ d_scores, gates, cell_states
        )

        d_embedded = (
            (self.cells[..., :feature_cnt].mT @ d_gates)
            .transpose(2, 0, 1, 3)
            .reshape(feature_cnt, -1)
        )
        d_embeddings = np.array(
            [
                np.bincount(bidir_symbols.ravel(), row, self.embeddings.shape[1])
                for row in d_embedded
            ]
        )
        gradients = (
            d_embeddings,
            (d_gates @ inputs[:-1].mT).sum(0),
            (d_scores @ hidden_states.mT).sum(0),
            d_transitions,
        )
        mean_gradients = Tagger(
            *((gradient / batch_size).astype(inputs.dtype) for gradient in gradients)
        )
        return loss / batch_size, mean_gradients, cell_states[-1]

    def _step(
        self,
        inputs: np.ndarray,
        prev_cell_state: np.ndarray,
        gates: np.ndarray,
        cell_state: np.ndarray,
        hidden_state: np.ndarray,
    ) -> None:
        """Run one LSTM step, writing `gates`, `cell_state` and `hidden_state` in place.

        Sigmoid is computed as a shifted and scaled tanh, so one call activates the candidate and all three gates.
        """
        hidden_size = self.width
        np.tanh(np.matmul(self.cells, inputs, out=gates), out=gates)
        sigmoids = gates[:, hidden_size:]
        sigmoids += 1
        sigmoids *= 0.5
        np.multiply(
            prev_cell_state, gates[:, 2 * hidden_size : 3 * hidden_size], out=cell_state
        )
        cell_state += np.multiply(
            gates[:, :hidden_size],
            gates[:, hidden_size : 2 * hidden_size],
            out=hidden_state,
        )
        np.tanh(cell_state, out=hidden_state)
        hidden_state *= gates[:, 3 * hidden_size :]

    def _back_through_time(
        self, d_hidden_states: np.ndarray, gates: np.ndarray, cell_states: np.ndarray
    ) -> np.ndarray:
        candidate, input_gate, forget_gate, output_gate = np.split(gates, 4, axis=2)
        cell_tanh = np.tanh(cell_states[1:])
        d_hidden_d_cell = output_gate * (1 - cell_tanh**2)
        local_gradients = [
            input_gate * (1 - candidate**2),
            2 * candidate * input_gate * (1 - input_gate),
            2 * cell_states[:-1] * forget_gate * (1 - forget_gate),
            2 * cell_tanh * output_gate * (1 - output_gate),
        ]
        d_stacked_gates = np.stack(local_gradients, axis=2)
        d_gates = d_stacked_gates.reshape(gates.shape)
        recurrent_weights = self.cells[..., -self.width - 1 : -1].mT.copy()
        d_hidden, d_cell = np.zeros_like(cell_states[:2])
        for t in reversed(range(len(gates))):
            d_hidden += d_hidden_states[t]
            d_cell += d_hidden * d_hidden_d_cell[t]
            d_stacked_gates[t, :, :3] *= d_cell[:, None]
            d_stacked_gates[t, :, 3] *= d_hidden
            d_cell *= forget_gate[t]
            d_hidden = recurrent_weights @ d_gates[t]
        return d_gates


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple:
    """Compute the summed loss and its score and transition gradients using the scaled forward-backward algorithm."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale_factors = np.empty_like(exp_scores[:, 0])
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        forward[t] /= forward[t].sum(axis=0, out=scale_factors[t])
    exp_scores /= scale_factors[:, None]
    for t in reversed(range(1, len(exp_scores))):
        exp_scores[t] *= backward[t]
        np.matmul(exp_transitions, exp_scores[t], out=backward[t - 1])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        exp_scores.dtype
    )
    transition_cnts = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    loss = (
        np.log(scale_factors).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * transition_cnts).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot_tags,
        exp_transitions * (forward[:-1] @ exp_scores[1:].mT).sum(axis=0)
        - transition_cnts,
    )
