"""Checks shared by the clustering tests."""

from __future__ import annotations

import numpy as np


def check_nearest_member_mean(points: np.ndarray, labels: np.ndarray, tol: float = 1e-3) -> None:
    """No cluster is empty and each row is nearest (within tol) to its own
    cluster's member mean."""
    ids = sorted(set(labels.tolist()))
    assert ids == list(range(len(ids))), ids
    centres = np.array([points[labels == c].mean(0) for c in ids])
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(points)), labels]
    assert np.all(np.sqrt(own) <= np.sqrt(d.min(1)) + tol)


def check_lexicographic(centres: np.ndarray) -> None:
    rows = [tuple(np.round(c, 9)) for c in centres]
    assert rows == sorted(rows)
