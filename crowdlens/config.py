"""Thresholds of the two clustering presets.

Every threshold is a strict ``>`` on the number of cleaned comments in one
period (a month or a day).
"""

from __future__ import annotations

from dataclasses import dataclass

DELETED_MARKER = "[deleted]"


@dataclass(frozen=True)
class ClusterConfig:
    """How a period's communities and authors are chosen for clustering.

    community_min: a community is active with more than this many comments.
    author_min: an author is kept with more than this many comments.
    authors_within_active: count an author's comments only inside active
        communities (strict) or over all communities (broad).
    k_from_active: take k as the root of the number of active communities
        (strict) or of all communities with a comment (broad).
    with_distance: report each community's distance to its cluster centre.
    """

    community_min: int = 900
    author_min: int = 300
    authors_within_active: bool = True
    k_from_active: bool = True
    with_distance: bool = False
    restarts: int = 10
    max_iter: int = 300
    seed: int = 0


STRICT = ClusterConfig()
BROAD = ClusterConfig(
    community_min=100,
    author_min=5,
    authors_within_active=False,
    k_from_active=False,
    with_distance=True,
)
