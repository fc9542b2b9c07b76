"""A linear-chain conditional random field (CRF) for BIO span tagging.

Emission scores have one row per token in the batch and one column per tag. Tokens constrained to
``OUTSIDE`` split the batch into independent chains, and each step is vectorized across chains.
"""

from dataclasses import dataclass

import numpy as np

from tastemill.llm.fitting import minimize

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_TAGS = 3


@dataclass(frozen=True)
class Crf:
    """CRF parameters: emission weights per feature and tag, and tag-to-tag transition scores."""

    weights: np.ndarray
    transitions: np.ndarray


class _Chains:
    """Runs of unconstrained tokens, sorted longest first so active chains always form a prefix."""

    def __init__(self, unconstrained: np.ndarray):
        boundaries = np.flatnonzero(np.diff(unconstrained, prepend=False, append=False))
        lengths = boundaries[1::2] - boundaries[0::2]
        order = np.argsort(-lengths, kind="stable")
        self.firsts = boundaries[0::2][order]
        self.lasts = boundaries[1::2][order] - 1
        self.later_steps = range(1, lengths.max(initial=0))
        self._going = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )

    def at(self, step: int) -> np.ndarray:
        return self.firsts[: self._going[step]] + step


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, outside_mask: np.ndarray
) -> np.ndarray:
    """Decode the most likely tags, constraining tokens in ``outside_mask`` to ``OUTSIDE``.

    A path can outscore the all-``OUTSIDE`` path only if some token scores higher with another tag
    under the best-case transitions. Chains with no such token, as in most prose, are skipped.
    """
    relative_transitions = transitions - transitions[OUTSIDE, OUTSIDE]
    max_gain = relative_transitions.max(axis=0) + relative_transitions[:, OUTSIDE].clip(
        0
    )
    chain_ids = np.cumsum(outside_mask)
    is_candidate = np.zeros(len(emissions) + 1, bool)
    for tag in (BEGIN, INSIDE):
        is_candidate[
            chain_ids[emissions[:, tag] + max_gain[tag] > emissions[:, OUTSIDE]]
        ] = True
    chains = _Chains(is_candidate[chain_ids] & ~outside_mask)
    best_scores = emissions.astype(np.float64)
    best_scores[chains.firsts] += transitions[OUTSIDE]
    backpointers = np.zeros(emissions.shape, np.int8)
    for idx in map(chains.at, chains.later_steps):
        path_scores = best_scores[idx - 1, :, None] + transitions
        backpointers[idx] = path_scores.argmax(axis=1)
        best_scores[idx] += path_scores.max(axis=1)
    tags = np.full(len(emissions), OUTSIDE, np.int8)
    tags[chains.lasts] = (best_scores[chains.lasts] + transitions[:, OUTSIDE]).argmax(
        axis=1
    )
    for idx in map(chains.at, reversed(chains.later_steps)):
        tags[idx - 1] = backpointers[idx, tags[idx]]
    return tags


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    outside_mask: np.ndarray,
    num_features: int,
    penalty: float = 0.1,
    iterations: int = 80,
) -> Crf:
    """Fit a CRF by L2-regularized maximum likelihood. ``features`` has one row per template."""
    active_features, feature_indices = np.unique(features, return_inverse=True)
    chains = _Chains(~outside_mask)
    unconstrained = ~outside_mask[:, None]
    one_hot = np.eye(NUM_TAGS)[np.where(outside_mask, OUTSIDE, tags)]
    observed_transitions = (one_hot[:-1] * unconstrained[:-1]).T @ (
        one_hot[1:] * unconstrained[1:]
    )
    observed_transitions[OUTSIDE] += one_hot[chains.firsts].sum(axis=0)
    observed_transitions[:, OUTSIDE] += one_hot[chains.lasts].sum(axis=0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, weights = np.split(params.reshape(-1, NUM_TAGS), [NUM_TAGS])
        emissions = sum(weights.take(template, axis=0) for template in feature_indices)
        log_z, marginals, expected_transitions = _forward_backward(
            emissions, transitions, chains
        )
        loss = (
            log_z
            - np.sum(emissions * one_hot * unconstrained)
            - np.sum(transitions * observed_transitions)
        )
        weight_grads = [
            sum(
                np.bincount(template, errors, len(active_features))
                for template in feature_indices
            )
            for errors in np.ascontiguousarray(
                ((marginals - one_hot) * unconstrained).T
            )
        ]
        gradient = np.vstack(
            [expected_transitions - observed_transitions, np.column_stack(weight_grads)]
        ).ravel()
        return loss + penalty / 2 * np.sum(params**2), gradient + penalty * params

    fitted = minimize(
        objective, np.zeros((NUM_TAGS + len(active_features)) * NUM_TAGS), iterations
    )
    weights = np.zeros((num_features, NUM_TAGS), np.float32)
    transitions, weights[active_features] = np.split(
        fitted.reshape(-1, NUM_TAGS), [NUM_TAGS]
    )
    return Crf(weights, transitions.copy())


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, chains: _Chains
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, per-token tag marginals and expected transition counts."""
    max_emissions = emissions.max(axis=1)
    exp_emissions = np.exp(emissions - max_emissions[:, None])
    exp_transitions = np.exp(transitions)
    alpha = np.zeros_like(exp_emissions)
    beta = np.zeros_like(exp_emissions)
    scales = np.ones((len(exp_emissions), 1))
    log_offset = 0.0
    for step in range(chains.later_steps.stop):
        idx = chains.at(step)
        unscaled = (
            alpha[idx - 1] @ exp_transitions if step else exp_transitions[OUTSIDE]
        ) * exp_emissions[idx]
        scales[idx] = unscaled.sum(axis=1, keepdims=True)
        alpha[idx] = unscaled / scales[idx]
        log_offset += np.sum(max_emissions[idx])
    end_scales = alpha[chains.lasts] @ exp_transitions[:, [OUTSIDE]]
    beta[chains.lasts] = exp_transitions[:, OUTSIDE] / end_scales
    transition_counts = np.zeros_like(exp_transitions)
    for idx in map(chains.at, reversed(chains.later_steps)):
        weighted_beta = exp_emissions[idx] * beta[idx] / scales[idx]
        beta[idx - 1] = weighted_beta @ exp_transitions.T
        transition_counts += (
            np.einsum("ti,tj->ij", alpha[idx - 1], weighted_beta) * exp_transitions
        )
    marginals = alpha * beta
    transition_counts[OUTSIDE] += marginals[chains.firsts].sum(axis=0)
    transition_counts[:, OUTSIDE] += marginals[chains.lasts].sum(axis=0)
    return (
        log_offset + np.log(scales).sum() + np.log(end_scales).sum(),
        marginals,
        transition_counts,
    )
