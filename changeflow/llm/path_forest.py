"""Choose the number and depth of chosen-path trees needed for a target recall."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

SIGNATURE_SIZE = 128
# Trees are deep enough to split the corpus into leaves if nodes shrink by this factor per level.
_SHRINKAGE = 3


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of a chosen-path search.

    Attributes:
        trees: Number of independent trees.
        depth: Maximum depth, at which all remaining nodes are compared exhaustively.
        forks: Mean number of signature positions that a node branches on.
        min_agreement: Minimum number of matching signature positions for a candidate pair.
    """

    trees: int
    depth: int
    forks: float
    min_agreement: int

    @property
    def stops(self) -> list[int]:
        """The levels at which nodes are evaluated. Strides grow with depth, as few nodes remain."""
        return sorted(
            {min(level, self.depth) for level in accumulate(range(1, self.depth + 1))}
        )


def plan_forest(
    num_sets: int, threshold: float, recall: float, leaf_size: int
) -> ForestConfig:
    """Return the smallest forest that reaches ``recall`` for a pair exactly at the threshold.

    With 1 / threshold forks, such a pair shares one node per level on average, while less similar
    pairs are eventually separated. The probability assumes that the pair must survive to the
    maximum depth, and is averaged over the binomial distribution of matching signature positions.
    Pairs that are more similar, or that reach a small node earlier, have higher recall.
    """
    depth = max(2, math.ceil(math.log(max(num_sets, 1) / leaf_size, _SHRINKAGE)))
    forks = 1 / threshold
    match_counts = np.arange(SIGNATURE_SIZE + 1)
    binomial_coeffs = np.array(
        [math.comb(SIGNATURE_SIZE, count) for count in match_counts], float
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** match_counts[::-1]
    )
    # Allow 1% of the false-negative budget for pruning pairs with low signature agreement.
    min_agreement = int(
        np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 100, side="right")
    )

    survival_probs = np.ones(len(match_counts))
    for _ in range(depth):
        miss_probs = 1 - survival_probs * match_counts / SIGNATURE_SIZE
        survival_probs = 1 - miss_probs ** math.floor(forks) * (
            1 - forks % 1 * (1 - miss_probs)
        )
    num_trees = 1
    while (match_pmf * (1 - (1 - survival_probs) ** num_trees))[
        min_agreement:
    ].sum() < recall:
        num_trees += 1
    return ForestConfig(num_trees, depth, forks, min_agreement)
