"""Shingling, MinHash signatures, and an inverted-index similarity join within a single task."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_SHINGLE_BATCH_SIZE = 4096
_LISTS_PER_SKIP = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their `shingle_words`-word shingles reach `percent` Jaccard similarity.

    A signature has `coordinates` values, and two documents agree on each with probability equal to
    their similarity. Only pairs that agree on at least `min_matches` are verified exactly. The
    false negative rate is at most `miss_rate` at the threshold, and far lower for closer pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.min_matches < 1
        ):
            raise ValueError(f"signatures cannot find such pairs: {self}")

    @cached_property
    def min_matches(self) -> int:
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    @cached_property
    def _salts(self) -> np.ndarray:
        salts = [
            xxh3_64_intdigest(b"%d" % i, self.seed) for i in range(self.coordinates)
        ]
        return np.array(salts, np.uint64)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Text with too few words is one shingle."""
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        width = min(self.shingle_words, len(words))
        hashes = words[: len(words) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ (hashes >> 32)) * _GOLDEN_RATIO_64 + words[
                offset : offset + len(hashes)
            ]
        hashes.sort()
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature. Each token encodes a coordinate and its minimum shingle.

        Shingles are ranked on 32 bits for speed. Tokens keep all 64 bits to avoid collisions
        between unrelated documents in a large corpus.
        """
        if len(shingles) > _SHINGLE_BATCH_SIZE:
            batches = np.array_split(
                shingles, math.ceil(len(shingles) / _SHINGLE_BATCH_SIZE)
            )
            shingles = np.unique(
                np.concatenate([self._least(batch) for batch in batches])
            )
        return (
            self._least(shingles) ^ self._salts if len(shingles) else shingles
        ).view(np.int64)

    def _least(self, shingles: np.ndarray) -> np.ndarray:
        factors = self._salts.astype(np.uint32) | 1
        offsets = (self._salts >> 32).astype(np.uint32)
        ranks = np.multiply.outer(
            factors, (shingles * _GOLDEN_RATIO_64 >> 32).astype(np.uint32)
        )
        ranks += offsets[:, None]
        return shingles[ranks.argmin(axis=1)]


class _PostingLists:
    """An inverted index from signature tokens to a task's documents, in document order."""

    def __init__(self, signatures: np.ndarray):
        self._signatures = signatures
        order = np.argsort(signatures, axis=None, kind="stable")
        self._posted = order // signatures.shape[1]
        self._list_start = np.searchsorted(signatures.ravel()[order], signatures)
        self._own_place = np.argsort(order).reshape(signatures.shape)

    def matches(
        self, doc: int, prefix: np.ndarray, eligible: np.ndarray, min_matches: int
    ) -> np.ndarray:
        """Return the earlier `eligible` documents sharing at least `min_matches` tokens with `doc`.

        Only the short posting lists, those of the `prefix`, are merged. The long ones are probed
        for existing candidates, which are pruned once they can no longer reach `min_matches`.
        Results are sorted by descending match count.
        """
        tokens = self._signatures[doc]
        in_prefix = (tokens[:, None] == prefix).any(axis=1)
        bounds = zip(self._list_start[doc, in_prefix], self._own_place[doc, in_prefix])
        postings = np.concatenate([self._posted[start:end] for start, end in bounds])
        counts = np.bincount(postings, minlength=doc)
        candidates = np.flatnonzero((counts > 0) & eligible)
        counts = counts[candidates]
        pending = np.flatnonzero(~in_prefix)
        while len(candidates) and len(pending):
            batch = pending[:_LISTS_PER_SKIP]
            pending = pending[_LISTS_PER_SKIP:]
            counts += (
                self._signatures[candidates[:, None], batch] == tokens[batch]
            ).sum(axis=1)
            can_match = counts + len(pending) >= min_matches
            candidates = candidates[can_match]
            counts = counts[can_match]
        return candidates[np.argsort(-counts, kind="stable")]


class _ShingleSets:
    """A task's shingle sets, dictionary-encoded so they can be intersected with a boolean mask."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        distinct, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sets = np.split(shingle_ids, np.cumsum(self.sizes)[:-1])
        self._flags = np.zeros(len(distinct), bool)

    def similar(self, doc: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        self._flags[self._sets[doc]] = True
        is_shared = self._flags[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._flags[self._sets[doc]] = False
        sizes = self.sizes[candidates]
        overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            100 * overlap >= percent * (self.sizes[doc] + sizes - overlap)
        ]


def merge_component_labels(
    labels: np.ndarray,
    prefixes: Sequence[np.ndarray],
    texts: Iterator[bytes],
    config: SimilarityConfig,
) -> np.ndarray:
    """Return the smallest label in each document's connected component among these documents.

    Documents with the same label are already known to be connected, so they are not compared.
    """
    shingles = list(map(config.shingles, texts))
    index = _PostingLists(np.stack(list(map(config.signature, shingles))))
    shingle_sets = _ShingleSets(shingles)
    labels = labels.copy()
    for doc in range(1, len(labels)):
        size = shingle_sets.sizes[doc]
        sizes = shingle_sets.sizes[:doc]
        is_similar_size = 100 * np.minimum(size, sizes) >= config.percent * np.maximum(
            size, sizes
        )
        eligible = is_similar_size & (labels[:doc] != labels[doc])
        candidates = index.matches(doc, prefixes[doc], eligible, config.min_matches)
        step = 4
        while len(candidates):
            if matched := set(
                labels[shingle_sets.similar(doc, candidates[:step], config.percent)]
            ):
                merged_labels = sorted(matched | {labels[doc]})
                labels[np.isin(labels, merged_labels, kind="sort")] = merged_labels[0]
            candidates, step = candidates[step:], 8 * step
            candidates = candidates[labels[candidates] != labels[doc]]
    return labels
