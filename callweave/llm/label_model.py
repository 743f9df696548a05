"""A generative label model for noisy voters, fitted to vote pattern counts.

Conditioned on the latent label, voters form a Chow-Liu tree in which each depends on one parent. This
avoids double-counting correlated voters as independent evidence. Expectation-maximization (EM)
jointly learns the tree, the voters' firing rates and the class prior.
"""

from dataclasses import dataclass

import numpy as np

# Additive smoothing: the pseudocount for each combination of two votes under each label.
_PRIOR_COUNT = 0.25
# EM converges within dozens of iterations, unless it oscillates between two equally good trees.
_MAX_ITERATIONS = 1000


@dataclass(frozen=True, eq=False)
class LabelModel:
    """The ``prior`` of label 1, each voter's parent in the tree, and the voters' pairwise distributions.

    ``joint[label, i, j, a, b]`` is the probability that voter ``i`` votes ``a`` and ``j`` votes ``b``, given
    ``label``. The root's parent is -1.
    """

    prior: float
    parents: np.ndarray
    joint: np.ndarray

    @property
    def firing_rates(self) -> np.ndarray:
        """For each label and voter, the probability that the voter fires."""
        return self.joint[:, :, 0, 1, :].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability of label 1 when it fires."""
        false_positives, true_positives = self.firing_rates * np.array(
            [[1 - self.prior], [self.prior]]
        )
        return true_positives / (true_positives + false_positives)

    @property
    def correlations(self) -> np.ndarray:
        """For each label, the correlation matrix of the votes."""
        rates = self.firing_rates
        std = np.sqrt(rates * (1 - rates))
        return (self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None]) / (
            std[:, :, None] * std[:, None]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary (0 or 1) votes."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for voter, parent in enumerate(self.parents):
            pair_probs = self.joint[:, voter, parent]
            if parent < 0:
                pair_probs = pair_probs.sum(axis=2, keepdims=True).repeat(2, axis=2)
            conditional_probs = pair_probs / pair_probs.sum(axis=1, keepdims=True)
            negative_likelihood, positive_likelihood = conditional_probs[
                :, votes[:, voter], votes[:, parent]
            ]
            log_odds += np.log(positive_likelihood / negative_likelihood)
        return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _build_max_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree rooted at voter 0, using Prim's algorithm."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        candidate_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents


def _estimate_parameters(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    expected_counts = counts * np.stack([1 - posteriors, posteriors])
    one_hot_votes = np.eye(2)[votes]
    joint = (
        np.einsum(
            "lp,pia,pjb->lijab",
            expected_counts,
            one_hot_votes,
            one_hot_votes,
            optimize=True,
        )
        + _PRIOR_COUNT
    )
    joint /= joint.sum(axis=(3, 4), keepdims=True)
    class_priors = (expected_counts.sum(axis=1) + 1) / (counts.sum() + 2)
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    mutual_information = np.einsum(
        "l,lijab->ij", class_priors, joint * np.log(joint / marginal_product)
    )
    return LabelModel(
        class_priors[1], _build_max_spanning_tree(mutual_information), joint
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, tolerance: float = 1e-5
) -> LabelModel:
    """Fit the model by EM to rows of ``votes`` weighted by ``counts``.

    ``labels`` holds each row's label, or NaN if unknown; all rows may be unlabelled. Unlabelled rows are
    initialized to a posterior of 1 if at least two voters fire, 0.5 if one does, and 0 otherwise.
    """
    is_unlabelled = np.isnan(labels)
    posteriors = np.where(is_unlabelled, np.minimum(votes.sum(axis=1) / 2, 1), labels)
    for _ in range(_MAX_ITERATIONS):
        model = _estimate_parameters(votes, counts, posteriors)
        previous_posteriors = posteriors
        posteriors = np.where(is_unlabelled, model.posterior(votes), labels)
        if (
            counts * np.abs(posteriors - previous_posteriors)
        ).sum() <= tolerance * counts.sum():
            break
    return model
