"""A linear-chain conditional random field (Lafferty et al. 2001), vectorized across sequences."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from ordersieve.llm.batches import lengths_to_offsets


class SequenceBatch:
    """A batch of sequences concatenated into flat arrays.

    Position `i` has `counts[i]` feature ids in `features`. `steps[i]` is the type of the transition
    into that position, which selects the transition weights. Type 0 starts a new sequence.
    """

    def __init__(
        self, features: Sequence[int], counts: Sequence[int], steps: Sequence[int]
    ) -> None:
        self.features = np.asarray(features, np.intp)
        self.steps = np.asarray(steps, np.intp)
        self.owners = np.repeat(np.arange(len(steps)), np.asarray(counts, np.intp))
        self.edges = np.append(np.flatnonzero(self.steps == 0), len(steps))

    @cached_property
    def by_time(self) -> list[np.ndarray]:
        """The positions of all sequences, grouped by time step."""
        timesteps = np.arange(len(self.steps)) - np.repeat(
            self.edges[:-1], np.diff(self.edges)
        )
        return np.split(
            timesteps.argsort(kind="stable"),
            lengths_to_offsets(np.bincount(timesteps))[1:-1],
        )


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with weights `emissions[state, feature]` and `transitions[type, previous state, state]`."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, num_states: int, features: int, num_transition_types: int
    ) -> Self:
        return cls(
            np.zeros((num_states, features)),
            np.zeros((num_transition_types, num_states, num_states)),
        )

    def fit(
        self,
        batch: SequenceBatch,
        labels: np.ndarray,
        epochs: int = 80,
        l2_penalty: float = 0.5,
    ) -> None:
        """Maximize the L2-regularized log-likelihood of `labels` using full-batch Adam."""
        weights = self.emissions, self.transitions
        first_moments = [0.0, 0.0]
        second_moments = [0.0, 0.0]
        for epoch in range(1, epochs + 1):
            learning_rate = (
                0.4
                * (1 - epoch / (epochs + 1))
                * (1 - 0.9**epoch) ** 0.5
                / (1 - 0.8**epoch)
            )
            for i, likelihood_grad in enumerate(list(self.gradients(batch, labels))):
                grad = likelihood_grad - l2_penalty * weights[i]
                first_moments[i] = 0.8 * first_moments[i] + 0.2 * grad
                second_moments[i] = 0.9 * second_moments[i] + 0.1 * grad**2
                weights[i][:] += (
                    learning_rate
                    * first_moments[i]
                    / (np.sqrt(second_moments[i]) + 1e-8)
                )

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return each sequence's most likely state path using Viterbi. Ties go to the lower state."""
        scores = self.scores(batch)
        best_scores = scores[:, 0].copy()
        backpointers = np.zeros(best_scores.shape, np.intp)
        for positions in batch.by_time[1:]:
            path_scores = best_scores[positions - 1, :, None] + scores[positions]
            best_scores[positions], backpointers[positions] = path_scores.max(
                1
            ), path_scores.argmax(1)
        states = best_scores.argmax(1)
        for positions in batch.by_time[:0:-1]:
            states[positions - 1] = backpointers[positions, states[positions]]
        return states

    def scores(self, batch: SequenceBatch) -> np.ndarray:
        """Return log potentials `[position, previous state, state]`. Sequences start from state 0."""
        emission_scores = [
            np.bincount(batch.owners, weights[batch.features], len(batch.steps))
            for weights in self.emissions
        ]
        return self.transitions[batch.steps] + np.transpose(emission_scores)[:, None, :]

    def gradients(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the emission gradient, then the transition gradient (observed minus expected counts)."""
        residuals = -self._marginals(batch)
        prev_labels = np.where(batch.steps == 0, 0, np.roll(labels, 1))
        residuals[np.arange(len(labels)), prev_labels, labels] += 1
        yield np.stack(
            [
                np.bincount(
                    batch.features,
                    state_residuals[batch.owners],
                    self.emissions.shape[1],
                )
                for state_residuals in np.einsum("nab->bn", residuals)
            ]
        )
        yield np.tensordot(np.eye(len(self.transitions))[:, batch.steps], residuals, 1)

    def _marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Compute pairwise marginals `[position, previous state, state]` using forward-backward."""
        potentials = np.exp(self.scores(batch))
        forward = np.zeros(potentials.shape[:2])
        forward[:, 0] = 1
        for positions in batch.by_time[1:]:
            messages = np.einsum(
                "na,nab->nb", forward[positions - 1], potentials[positions - 1]
            )
            forward[positions] = messages / messages.sum(1, keepdims=True)
        backward = np.ones_like(forward)
        for positions in batch.by_time[:0:-1]:
            messages = np.einsum(
                "nab,nb->na", potentials[positions], backward[positions]
            )
            backward[positions - 1] = messages / messages.sum(1, keepdims=True)
        joint = forward[:, :, None] * potentials * backward[:, None, :]
        return joint / joint.sum((1, 2), keepdims=True)
