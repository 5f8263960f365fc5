"""Binary codes for unit vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Vectors are centred, projected onto their principal components, and rotated towards the vertices of
a hypercube, which balances the bits and keeps most values far from zero. Longer codes concatenate
several randomly initialised rotations. For multi-index hashing (Norouzi, Punjani and Fleet, 2012),
each code is split into substrings, one key per hash table, so codes within a small Hamming distance
collide in at least one table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_MAX_COMPONENTS = 128
_ROTATION_ITERATIONS = 20
# Length of the code prefix used to compare vectors within a bucket.
SKETCH_BITS = 256
_VECTORS_PER_BUCKET = 16
_NUM_PROBE_PAIRS = 4000


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2))
    for _ in range(_ROTATION_ITERATIONS):
        signs = np.where(projected @ rotation > 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(projected.T @ signs)
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class HammingIndex:
    """Encodes vectors as binary codes and splits them into ``tables`` keys of ``key_bits`` bits.

    Attributes:
        radius: Maximum Hamming distance between the sketches of a candidate pair.
        probe_recall: Recall measured during fitting on pairs exactly at the similarity threshold.
    """

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    tables: int
    radius: int
    probe_recall: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_vectors: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> HammingIndex:
        """Learn codes from a sample of unit vectors and size the hash tables for ``num_vectors``.

        Key length grows with the dataset to keep buckets small. Tables are then added until the
        target ``recall`` is reached on probe pairs whose cosine similarity equals ``threshold``.
        """
        rng = np.random.default_rng(seed)
        # Shrink the mean towards zero, since a small sample estimates the population mean poorly.
        centre = sample.sum(0) / (len(sample) + sample.shape[1])
        centred = sample - centre
        components = np.linalg.eigh(centred.T @ centred)[1][:, -_MAX_COMPONENTS:]
        max_key_bits = min((num_vectors // _VECTORS_PER_BUCKET).bit_length(), 40)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** max_key_bits
        code_bits = max(
            -1.5 * math.log(1 - recall) / collision_prob * max_key_bits, SKETCH_BITS
        )
        rotations = range(math.ceil(code_bits / components.shape[1]))
        projected = centred @ components
        planes = np.hstack(
            [components @ learn_rotation(projected, rng) for _ in rotations]
        )

        left, right = _generate_probe_pairs(sample, threshold, rng)
        bit_diffs = ((left - centre) @ planes > 0) != ((right - centre) @ planes > 0)
        distances = bit_diffs[:, :SKETCH_BITS].sum(1)
        radius = int(np.quantile(distances, 0.999)) + 1
        for key_bits in range(max_key_bits, 0, -1):
            num_tables = planes.shape[1] // key_bits
            misses = (
                bit_diffs[:, : num_tables * key_bits]
                .reshape(-1, num_tables, key_bits)
                .any(2)
            )
            recall_curve = (
                np.logical_or.accumulate(~misses, 1) & (distances <= radius)[:, None]
            ).mean(0)
            if recall_curve[-1] >= recall:
                num_tables = int(np.searchsorted(recall_curve, recall)) + 1
                planes = planes[:, : max(num_tables * key_bits, SKETCH_BITS)]
                return cls(
                    centre,
                    planes,
                    key_bits,
                    num_tables,
                    radius,
                    float(recall_curve[num_tables - 1]),
                )
        return cls(centre, planes, 0, 1, radius, float((distances <= radius).mean()))

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket keys, prefixed with their table index, and its sketch."""
        bits = (unit_vectors - self.centre) @ self.planes > 0
        substrings = bits[:, : self.tables * self.key_bits]
        keys = substrings.reshape(len(unit_vectors), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )
        sketches = np.packbits(bits[:, :SKETCH_BITS], axis=1)
        return keys | np.arange(self.tables) << self.key_bits, sketches


def _generate_probe_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate vector pairs with the given cosine similarity.

    Half are made by rotating a sampled vector towards another, and half in a random direction.
    """
    anchors, targets = (
        sample[rng.integers(len(sample), size=_NUM_PROBE_PAIRS)] for _ in range(2)
    )
    directions = 1e-3 * rng.standard_normal(anchors.shape)
    directions[::2] += targets[::2]
    directions -= anchors * (directions * anchors).sum(1, keepdims=True)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * directions
