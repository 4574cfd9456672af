"""Generative label model that combines noisy labeling functions into a label probability.

Each labeling function (LF) either fires or abstains. Given the latent label, an LF has its own
firing rate and may depend on one other LF, so correlated LFs are not double-counted (Ratner et
al., 2016). Expectation-maximisation (EM) estimates the rates from the frequency of each vote
pattern. The dependencies are the edges of a Chow-Liu tree that improve the penalised likelihood.
"""

from dataclasses import dataclass

import numpy as np

EM_STEPS = 100
PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model. ``rates[label, lf, parent_vote]`` is the probability that an LF fires.

    An LF with no dependency is its own parent, and its parent vote is always treated as 0.
    ``accuracies`` holds, for each LF, the probability that the label is 1 given that it fires.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each label and each row of a boolean vote matrix."""
        rates = self.rates[
            :, np.arange(len(self.parents)), _get_parent_votes(votes, self.parents)
        ]
        log_likelihoods = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return log_likelihoods + np.log([[1 - self.prior], [self.prior]])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_joint = self.log_joint(votes)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a label model to vote patterns, their row counts and their labels (NaN if unlabelled).

    Labels are optional. If labelled rows are the minority, unlabelled rows are downweighted to the
    same total weight, so the latent label does not drift to an unrelated split of a large corpus.
    """
    is_unlabelled = np.isnan(labels)
    weights = counts.astype(float)
    n_labelled = counts[~is_unlabelled].sum()
    if 0 < n_labelled < counts.sum() / 2:
        weights[is_unlabelled] *= n_labelled / counts[is_unlabelled].sum()
    init_probs = np.where(is_unlabelled, 1 - 0.5 ** votes.sum(axis=1), labels)

    def run_em(parents: np.ndarray) -> tuple[float, LabelModel]:
        probs, prev_log_likelihood = init_probs, -np.inf
        for _ in range(EM_STEPS):
            model = _m_step(votes, np.array([1 - probs, probs]) * weights, parents)
            log_joint = np.where(labels == [[1], [0]], -np.inf, model.log_joint(votes))
            log_marginal = np.logaddexp(*log_joint)
            probs = np.exp(log_joint[1] - log_marginal)
            log_likelihood = weights @ log_marginal
            if log_likelihood - prev_log_likelihood <= 1e-7 * weights.sum():
                break
            prev_log_likelihood = log_likelihood
        return log_likelihood, model

    # Refit from scratch for each edge: adding all edges at once would explain away the label.
    best_log_likelihood, model = run_em(np.arange(votes.shape[1]))
    penalty = np.log(weights.sum() + 2)
    for child, parent in _chow_liu_edges(
        votes, np.array([1 - init_probs, init_probs]) * weights
    ):
        parents = model.parents.copy()
        parents[child] = parent
        log_likelihood, candidate_model = run_em(parents)
        if log_likelihood > best_log_likelihood + penalty:
            best_log_likelihood, model = log_likelihood, candidate_model
    return model


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents != np.arange(len(parents)))).astype(int)


def _m_step(
    votes: np.ndarray, label_weights: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Estimate the model parameters from the weight of each vote pattern under each label."""
    parent_mask = _get_parent_votes(votes, parents)[:, :, None] == [0, 1]
    n_seen, n_fired = (
        np.tensordot(label_weights, mask, 1)
        for mask in (parent_mask, parent_mask & votes[:, :, None])
    )
    rates = (n_fired + PSEUDO_COUNT) / (n_seen + 1)
    label_totals = label_weights.sum(axis=1) + PSEUDO_COUNT
    fire_totals = n_fired.sum(axis=2) + PSEUDO_COUNT
    return LabelModel(
        label_totals[1] / label_totals.sum(),
        parents,
        rates,
        fire_totals[1] / fire_totals.sum(axis=0),
    )


def _chow_liu_edges(
    votes: np.ndarray, label_weights: np.ndarray
) -> list[tuple[int, int]]:
    """Return the tree's (child, parent) edges by descending mutual information given the label."""
    n_lfs = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * n_lfs).astype(float)
    )
    # Axes after the reshape: label, first LF, its vote, second LF, its vote.
    joint_counts = (
        np.array([(one_hot.T * weights) @ one_hot for weights in label_weights])
        + PSEUDO_COUNT
    )
    joint_counts = joint_counts.reshape(2, n_lfs, 2, n_lfs, 2)
    marginal_a = joint_counts.sum(axis=4, keepdims=True)
    marginal_b = joint_counts.sum(axis=2, keepdims=True)
    expected_counts = (
        marginal_a * marginal_b / joint_counts.sum(axis=(2, 4), keepdims=True)
    )
    mutual_info = (joint_counts * np.log(joint_counts / expected_counts)).sum(
        axis=(0, 2, 4)
    )
    in_tree, edges = np.arange(n_lfs) == 0, []
    while not in_tree.all():
        edge_scores = np.where(~in_tree[:, None] & in_tree, mutual_info, -np.inf)
        edges.append(np.unravel_index(edge_scores.argmax(), edge_scores.shape))
        in_tree[edges[-1][0]] = True
    return sorted(edges, key=mutual_info.__getitem__, reverse=True)
