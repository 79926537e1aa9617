"""An R-tree over count vectors that prunes candidate pairs of sets without comparing their elements.

Each set's elements are hashed into buckets, and the per-bucket counts form a point. Within a bucket, two sets
share at most the smaller of their counts, so the sum of the minima is an upper bound on their overlap. The
upper corner of a bounding box gives the same bound for every point inside it.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

_FAN_OUT = 8
_MIN_GROUPS = 32


def count_vector(hashes: np.ndarray) -> bytes:
    """Return a set's per-bucket element counts, serialized as bytes.

    Buckets average two to four elements; with larger buckets, the counts would be too similar for pruning.
    """
    num_buckets = max(_MIN_GROUPS, (1 << len(hashes).bit_length()) // 4)
    return (
        np.bincount(hashes.view(np.int64) & (num_buckets - 1), minlength=num_buckets)
        .astype(np.uint16)
        .tobytes()
    )


def to_count_matrix(vectors: Sequence[bytes]) -> np.ndarray:
    """Stack count vectors as matrix rows, merging the buckets of longer vectors to match the shortest."""
    counts = [np.frombuffer(vector, np.uint16) for vector in vectors]
    num_buckets = min(map(len, counts))
    return np.stack(
        [row.reshape(-1, num_buckets).sum(axis=0, dtype=np.int32) for row in counts]
    )


def meets_jaccard_threshold(
    overlap: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: Fraction,
):
    """Check whether sets with these sizes and overlap meet the Jaccard threshold, using exact integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (left_sizes + right_sizes - overlap) * threshold.numerator
    )


class CountTree:
    """A bulk-loaded R-tree. Each node sorts its points along their widest axis and splits them among its children.

    For each entry, a node stores the upper corner of its bounding box and its minimum set size. Leaf entries
    are the points themselves.
    """

    def __init__(self, points: np.ndarray, members: np.ndarray | None = None) -> None:
        self.members = np.arange(len(points)) if members is None else members
        self.children: list[CountTree] = []
        node_points = points[self.members]
        if len(node_points) <= _FAN_OUT:
            self.corners = node_points
            self.least_sizes = node_points.sum(axis=1)
            return
        sorted_members = self.members[
            np.argsort(
                node_points[:, np.ptp(node_points, axis=0).argmax()], kind="stable"
            )
        ]
        splits = np.array_split(
            sorted_members, min(_FAN_OUT, -(-len(node_points) // _FAN_OUT))
        )
        self.children = [CountTree(points, split) for split in splits]
        self.corners = np.stack([child.corners.max(axis=0) for child in self.children])
        self.least_sizes = np.array(
            [child.least_sizes.min() for child in self.children]
        )

    def candidates(self, probes: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return a probe-by-point boolean mask of the pairs whose Jaccard upper bound meets ``threshold``."""
        is_candidate = np.zeros((len(probes), len(self.members)), bool)
        sizes = probes.sum(axis=1, keepdims=True)
        stack = [(self, np.arange(len(probes)))]
        while stack:
            node, probe_ids = stack.pop()
            overlap = np.minimum(probes[probe_ids, None, :], node.corners).sum(axis=2)
            may_match = meets_jaccard_threshold(
                overlap,
                sizes[probe_ids],
                np.maximum(node.least_sizes, overlap),
                threshold,
            )
            if node.children:
                stack += [
                    (child, probe_ids[mask])
                    for child, mask in zip(node.children, may_match.T)
                    if mask.any()
                ]
            else:
                is_candidate[probe_ids[:, None], node.members] = may_match
        return is_candidate
