"""Estimate mixture weights with expectation-maximisation (EM), vectorised across documents.

Arrays have one row per source (mixture component) and one column per span or document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from mailtrail.llm.arrays import run_sums

_MAX_ITERATIONS = 30
_TOLERANCE = 1e-3
_EPSILON = 1e-300


@dataclass(frozen=True)
class SpanLikelihoods:
    """The likelihood of each span under each source, relative to the span's most likely source."""

    likelihoods: np.ndarray
    sizes: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(
        cls, log_likelihoods: np.ndarray, sizes: np.ndarray, spans: np.ndarray
    ) -> SpanLikelihoods:
        """Build from log-likelihoods, span lengths (`sizes`) and spans per document (`spans`)."""
        relative = np.ascontiguousarray(log_likelihoods, np.float64)
        relative = relative - relative.max(axis=0)
        return cls(
            np.maximum(np.exp(relative), _EPSILON), sizes.astype(np.float64), spans
        )

    def only(self, doc_mask: np.ndarray) -> SpanLikelihoods:
        """Return the likelihoods for the documents selected by `doc_mask`."""
        span_mask = np.repeat(doc_mask, self.spans)
        return SpanLikelihoods(
            self.likelihoods.compress(span_mask, 1),
            self.sizes[span_mask],
            self.spans[doc_mask],
        )

    def joint(self, shares: np.ndarray) -> np.ndarray:
        """Return the joint probability of each source and span, given each document's shares."""
        return self.likelihoods * np.repeat(shares, self.spans, axis=1)

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each document, given its shares."""
        return run_sums(np.log(self.joint(shares).sum(axis=0)), self.spans)


def estimate_shares(evidence: SpanLikelihoods, source_mask: np.ndarray) -> np.ndarray:
    """Estimate each document's mixture weights over the sources selected by `source_mask`.

    Each iteration splits every span among the sources by posterior probability (E-step) and
    normalises the totals into new shares (M-step). Converged documents are no longer updated.
    """
    shares = source_mask / source_mask.sum(axis=0)
    active = np.arange(shares.shape[1])
    for _ in range(_MAX_ITERATIONS):
        joint = evidence.joint(shares[:, active])
        totals = run_sums(joint * (evidence.sizes / joint.sum(axis=0)), evidence.spans)
        new_shares = totals / totals.sum(axis=0)
        unconverged = np.abs(new_shares - shares[:, active]).max(axis=0) > _TOLERANCE
        shares[:, active] = new_shares
        if not unconverged.any():
            break
        active = active[unconverged]
        evidence = evidence.only(unconverged)
    return shares


def select_mixture(evidence: SpanLikelihoods, penalty: float) -> np.ndarray:
    """Select each document's sources by penalised likelihood and return their shares.

    Uses greedy forward selection, trying sources in descending order of share in the full mixture.
    Sources are added while the log-likelihood gain exceeds `penalty` plus the Bayesian information
    criterion (BIC) penalty for one parameter.
    """
    shape = len(evidence.likelihoods), len(evidence.spans)
    order = np.argsort(
        -estimate_shares(evidence, np.ones(shape)), axis=0, kind="stable"
    )
    ranks = np.argsort(order, axis=0)
    min_gain = penalty + np.log(evidence.spans) / 2

    shares = (ranks == 0).astype(np.float64)
    log_lik = evidence.log_likelihood(shares)
    active = np.arange(shape[1])
    for num_sources in range(2, shape[0] + 1):
        new_shares = estimate_shares(evidence, ranks[:, active] < num_sources)
        new_log_lik = evidence.log_likelihood(new_shares)
        improved = new_log_lik - log_lik > min_gain[active]
        if not improved.any():
            break
        active = active[improved]
        evidence = evidence.only(improved)
        log_lik = new_log_lik[improved]
        shares[:, active] = new_shares[:, improved]
    return shares


def source_confidence(
    evidence: SpanLikelihoods, shares: np.ndarray, source: np.ndarray
) -> np.ndarray:
    """Return the posterior that the spans assigned to each document's `source` came from it."""
    joint = evidence.joint(shares)
    responsibilities = joint[
        np.repeat(source, evidence.spans), np.arange(joint.shape[1])
    ] / joint.sum(axis=0)
    log_likelihoods = run_sums(
        np.log(evidence.likelihoods) * responsibilities, evidence.spans
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    return odds[source, np.arange(len(source))] / odds.sum(axis=0)
