"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", VLDB 2021).

Each register stores the truncated logarithm of the minimum exponential sample that the set's elements generate for it.
The sketch of a union is the register-wise maximum. The probability that two sets collide in a register is at least
their Jaccard similarity, so registers can be used for LSH banding like MinHash values.
"""

import math
from dataclasses import dataclass

import numpy as np

from tradeshelf.llm.arrays import GOLDEN_RATIO_64, mix64

REGISTER_DTYPE = np.dtype("<u2")
_POINTS_PER_BATCH = 2**15
_SEARCH_STEPS = 12


@dataclass(frozen=True)
class SetSketch:
    """Sketch parameters: the register count, the logarithm base and the rate of the exponential distribution."""

    size: int
    base: float = 1.001
    rate: float = 20.0

    def of(
        self, element_hashes: np.ndarray, set_ids: np.ndarray, set_count: int
    ) -> np.ndarray:
        """Compute one row of registers per set, given 64-bit element hashes and the set id of each element.

        Each element generates ascending, exponentially spaced points and assigns each to a random register, so its
        first point in each register is an independent exponential sample. An element is dropped once it can no longer
        lower any of its set's minima.
        """
        minima = np.full((set_count, self.size), np.inf)
        last_points = np.zeros(len(element_hashes))
        offset = 0
        while len(element_hashes):
            steps = min(math.ceil(_POINTS_PER_BATCH / len(element_hashes)), self.size)
            bits = mix64(
                GOLDEN_RATIO_64
                * np.arange(offset, offset + steps, dtype=np.uint64)[:, None]
                + element_hashes
            )
            points = -np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40)
            points[0] += last_points
            points = points.cumsum(axis=0) if steps > 1 else points
            registers = ((bits & 0xFFFFFF) * self.size >> 24).view(np.int64)
            np.minimum.at(
                minima.ravel(),
                (set_ids * self.size + registers).ravel(),
                points.ravel(),
            )
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
            element_hashes = element_hashes[active]
            set_ids = set_ids[active]
            last_points = points[-1][active]
            offset = offset + steps
        levels = np.floor(
            1 - np.log(minima / (self.rate * self.size)) / math.log(self.base)
        )
        return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge sketches pairwise into the sketches of their unions."""
        return np.maximum(left, right)


class JointLikelihood:
    """Likelihood function of the Jaccard similarity for pairs of sketches of non-empty sets with known sizes."""

    def __init__(
        self,
        sketch: SetSketch,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self.base = sketch.base
        self.greater = np.count_nonzero(left > right, axis=1)
        self.less = np.count_nonzero(left < right, axis=1)
        self.equal = sketch.size - self.greater - self.less
        self.left_share = left_sizes / (left_sizes + right_sizes)
        self.limit = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the observed greater, less and equal register counts at ``similarity``."""
        left, right = self.left_share, 1 - self.left_share
        p_greater = self._chance(left - right * similarity)
        p_less = self._chance(right - left * similarity)
        outcomes = (
            (self.greater, p_greater),
            (self.less, p_less),
            (self.equal, 1 - p_greater - p_less),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-12))
            for count, probability in outcomes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarities, found by bisection on the slope of the concave log-likelihood."""
        low, high = np.zeros_like(self.limit), self.limit
        for _ in range(_SEARCH_STEPS):
            mid = (low + high) / 2
            is_increasing = self.at(mid + 1e-7) > self.at(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def _chance(self, exclusive_fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(-exclusive_fraction * (self.base - 1) / self.base) / math.log(
            self.base
        )
