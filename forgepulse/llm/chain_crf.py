"""A binary linear-chain conditional random field (CRF) for content vs. boilerplate labelling.

With two labels, each position needs a single emission score: the content score minus the
boilerplate score. Each pair of adjacent positions needs a single transition cost, which applies
when the label changes.
"""

from dataclasses import dataclass

import numpy as np

from forgepulse.llm.training import minimise_bfgs, sigmoid


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF whose ``weights`` map a position's features to its emission score."""

    weights: np.ndarray
    switch_cost: float

    def decode(self, features: np.ndarray, chain_ids: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels, with ``True`` for content. Ties resolve to content.

        ``chain_ids`` identifies the chain that each row of ``features`` belongs to.
        """
        has_previous = np.diff(chain_ids, prepend=-1) == 0
        costs = (has_previous * self.switch_cost).tolist()
        margins, margin = [], 0.0
        for emission, cost in zip((features @ self.weights).tolist(), costs):
            # Score of the best path ending in content minus that of the best ending in boilerplate.
            margin = emission + (
                cost if margin > cost else -cost if margin < -cost else margin
            )
            margins.append(margin)
        labels, transition_bias = [], 0.0
        for margin, cost in zip(reversed(margins), reversed(costs)):
            labels.append(margin + transition_bias >= 0)
            transition_bias = cost if labels[-1] else -cost
        return np.array(labels[::-1], bool)

    def fit(
        self, features: np.ndarray, labels: np.ndarray, chain_ids: np.ndarray
    ) -> "ChainCrf":
        """Fit a MAP model to short labelled chains, with a Gaussian prior centred on this model."""
        if not len(labels):
            return self
        _, chain_starts, chain_idx = np.unique(
            chain_ids, return_index=True, return_inverse=True
        )
        positions = np.arange(len(chain_ids)) - chain_starts[chain_idx]
        shape = (positions.max() + 1, len(chain_starts))
        has_previous = np.zeros(shape, bool)
        has_previous[positions, chain_idx] = positions > 0
        n_switches = np.count_nonzero((positions[1:] > 0) & (labels[1:] != labels[:-1]))
        observed = np.append(labels @ features, -n_switches)
        prior = np.append(self.weights, self.switch_cost)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = np.zeros(shape)
            emissions[positions, chain_idx] = features @ params[:-1]
            log_z, p_content, p_switch = _forward_backward(
                emissions, has_previous * params[-1]
            )
            expected = np.append(
                p_content[positions, chain_idx] @ features,
                -p_switch[has_previous].sum(),
            )
            delta = params - prior
            return (
                log_z - observed @ params + delta @ delta / 2,
                expected - observed + delta,
            )

        best_params = minimise_bfgs(objective, prior)
        return ChainCrf(best_params[:-1], max(float(best_params[-1]), 0.0))


def _forward_backward(
    emissions: np.ndarray, costs: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function and the content and label-switch marginals.

    A switch marginal is the probability that the label changes just before a position. Rows are
    positions and columns are chains. Messages are log odds of content.
    """
    forward = emissions.copy()
    backward = emissions.copy()
    right_messages = np.zeros_like(emissions)
    p_switch = np.zeros_like(emissions)
    log_z = 0.0
    for pos in range(1, len(emissions)):
        boilerplate_score = np.logaddexp(0, forward[pos - 1] - costs[pos])
        forward[pos] += np.logaddexp(forward[pos - 1], -costs[pos]) - boilerplate_score
        log_z += boilerplate_score.sum()
    for pos in range(len(emissions) - 1, 0, -1):
        left = forward[pos - 1]
        right = backward[pos]
        cost = costs[pos]
        right_messages[pos - 1] = np.logaddexp(right, -cost) - np.logaddexp(
            0, right - cost
        )
        backward[pos - 1] += right_messages[pos - 1]
        p_switch[pos] = sigmoid(
            np.logaddexp(left, right) - cost - np.logaddexp(0, left + right)
        )
    log_z += np.logaddexp(0, forward[-1]).sum()
    return log_z, sigmoid(forward + right_messages), p_switch
