"""Language identification using hyperdimensional profiles of letter trigrams.

Every letter has a random vector of +1 and -1. A trigram's vector is the product of its letters'
vectors, each rotated by its position, and a text's profile is the sum over its trigrams. A
language's prototype sums the profiles of its texts, and a text is classified by the prototype with
the highest cosine similarity (Joshi, Halseth and Kanerva, "Language Geometry using Random
Indexing", 2016).
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from fleetpulse.config import collect_config
from fleetpulse.functions.text import collect_ordered_list
from fleetpulse.llm.frames import with_passthrough_columns, restore_passthrough_columns
from fleetpulse.llm.texts import iter_text_blocks, limit_arrow_batch_size

UNDETERMINED = "und"

# More labels than this suggest the wrong column was used. This also bounds the broadcast model.
MAX_LANGUAGES = 10_000

_SPACE = ord(" ")
_TRIGRAM_BATCH_SIZE = 1024

# Maximum bytes and texts per block. The text limit keeps a (trigram, text) key within 63 bits.
_BLOCK_LIMITS = (2**20, 1024)

# Training weights are scaled to this norm and rounded, so their sums do not depend on row order.
_TRAINING_NORM = 4096


@dataclass(frozen=True, eq=False)
class _Trigrams:
    """Sparse trigram weights for each text in a block, with entries sorted by trigram."""

    alphabet: np.ndarray
    spelling: np.ndarray
    trigram: np.ndarray
    text: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "_Trigrams":
        """Extract trigrams from words padded with one space, weighted by 1 + floor(log2(count))."""
        padded = [f" {text} " if any(map(str.isalpha, text)) else " " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int16), list(map(len, padded))
        )
        observed = np.flatnonzero(np.bincount(code_points))
        alphabet, letter_ids = np.unique(
            list(map(_normalize_code_point, observed)), return_inverse=True
        )
        letter_lookup = np.zeros(observed[-1] + 1, np.int64)
        letter_lookup[observed] = letter_ids
        letters = letter_lookup[code_points]

        # Collapse consecutive spaces within each text. The space has index 0 in the alphabet.
        keep_mask = np.ones(len(letters), bool)
        keep_mask[1:] = (letters[1:] + letters[:-1] > 0) | (
            text_ids[1:] != text_ids[:-1]
        )
        letters = letters[keep_mask]
        text_ids = text_ids[keep_mask]
        base = len(alphabet)
        codes = (letters[:-2] * base + letters[1:-1]) * base + letters[2:]
        entries = (codes * len(texts) + text_ids[2:])[text_ids[2:] == text_ids[:-2]]
        entries, counts = np.unique(entries, return_counts=True)
        codes, entry_text_ids = np.divmod(entries, len(texts))
        is_first = np.diff(codes, prepend=-1) > 0
        trigram_letters = np.stack(np.unravel_index(codes[is_first], (base,) * 3))
        return cls(
            alphabet,
            trigram_letters,
            np.cumsum(is_first) - 1,
            entry_text_ids,
            np.frexp(counts)[1],
        )


def _normalize_code_point(point: int) -> int:
    """Lowercase a letter or combining mark, and map everything else to a space."""
    character = chr(point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


@dataclass(frozen=True)
class LetterVectorSpace:
    """Letter vectors derived from `seed`, so any alphabet works and nothing is stored."""

    dimensions: int = 2048
    seed: int = 0

    def letter_vector(self, point: int) -> np.ndarray:
        digest = hashlib.shake_128(f"{self.seed} {point}".encode()).digest(
            self.dimensions // 8 + 1
        )
        bits = np.unpackbits(np.frombuffer(digest, np.uint8), count=self.dimensions)
        return 1 - 2 * bits.astype(np.int8)

    def bundles(
        self,
        trigrams: _Trigrams,
        weights: np.ndarray,
        group_ids: np.ndarray,
        num_groups: int,
    ) -> np.ndarray:
        """Return the weighted sum of trigram vectors for each of `num_groups` groups."""
        letters = np.stack([self.letter_vector(point) for point in trigrams.alphabet])
        first = np.roll(letters, 2, axis=1)
        second = np.roll(letters, 1, axis=1)
        sums = np.zeros((num_groups, self.dimensions), weights.dtype)
        for start in range(0, trigrams.spelling.shape[1], _TRIGRAM_BATCH_SIZE):
            a, b, c = trigrams.spelling[:, start : start + _TRIGRAM_BATCH_SIZE]
            batch = slice(*np.searchsorted(trigrams.trigram, [start, start + len(a)]))
            bins = group_ids[batch] * len(a) + trigrams.trigram[batch] - start
            weight_matrix = np.bincount(
                bins, weights[batch], num_groups * len(a)
            ).reshape(num_groups, len(a))
            trigram_vectors = first[a] * second[b] * letters[c]
            sums += weight_matrix.astype(sums.dtype) @ trigram_vectors.astype(
                sums.dtype
            )
        return sums

    def profiles(self, texts: list[str]) -> np.ndarray:
        """Return the profile of each text in a block, or a zero vector if it has no letters."""
        trigrams = _Trigrams.of(texts)
        return self.bundles(
            trigrams, trigrams.weight.astype(np.float32), trigrams.text, len(texts)
        )


@dataclass(frozen=True, eq=False)
class Prototypes:
    """A trained model with one row of `vectors` per language. `languages` is sorted by name."""

    space: LetterVectorSpace
    languages: tuple[str, ...]
    vectors: np.ndarray


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def learn_prototypes(
    docs: DataFrame, space: LetterVectorSpace = LetterVectorSpace()
) -> Prototypes:
    """Train one prototype per `lang` from the full `text` of its documents.

    Texts have equal weight regardless of length, and duplicate rows are counted each time. Rows
    with a null language or no letters are ignored.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            labels = iter(batch["lang"].to_pylist())
            for block in iter_text_blocks(batch["text"], *_BLOCK_LIMITS):
                langs = pa.array(
                    [next(labels) for _ in block], pa.string()
                ).dictionary_encode()
                trigrams = _Trigrams.of(block.to_pylist())
                norms = np.sqrt(np.bincount(trigrams.text, trigrams.weight**2))
                weights = np.rint(
                    _TRAINING_NORM * trigrams.weight / norms[trigrams.text]
                )
                lang_ids = langs.indices.to_numpy()[trigrams.text]
                bundles = space.bundles(
                    trigrams, weights, lang_ids, len(langs.dictionary)
                )
                for lang, bundle in zip(langs.dictionary.to_pylist(), bundles):
                    if bundle.any():
                        sums[lang] += bundle.astype(np.int64)
        if sums:
            yield pa.record_batch({"lang": list(sums), "bundle": list(sums.values())})

    totals = (
        limit_arrow_batch_size(docs)
        .select("lang", "text")
        .dropna()
        .mapInArrow(sum_partition, "lang string, bundle array<long>")
        .select("lang", posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(collect_ordered_list("total", "pos"))
    )
    by_lang = dict(sorted(collect_config(totals, "languages", MAX_LANGUAGES)))
    vectors = np.array(list(by_lang.values()), np.int64).reshape(
        len(by_lang), space.dimensions
    )
    return Prototypes(space, tuple(by_lang), vectors)


def with_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add `lang_pred` and its cosine similarity `score` (0 to 1), based only on the full `text`.

    Ties are broken by language name. A text that is null or has no letters gets `und` with score
    0, as does every text if the model is empty. All rows are preserved, including duplicates.
    """
    space = prototypes.space
    labels = [*prototypes.languages, UNDETERMINED]
    unit_vectors = docs.sparkSession.sparkContext.broadcast(
        _l2_normalize(prototypes.vectors)
    )

    @arrow_udf("lang string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in (
            block
            for texts in batches
            for block in iter_text_blocks(texts, *_BLOCK_LIMITS)
        ):
            profiles = _l2_normalize(space.profiles(block.to_pylist()))
            # The last column represents `und`, which is chosen only for an empty profile or model.
            is_empty = ~profiles.any(axis=1, keepdims=True)
            cosines = np.hstack(
                [profiles @ unit_vectors.value.T - is_empty, 2.0 * is_empty - 2]
            )
            langs = pa.array(labels).take(cosines.argmax(axis=1))
            scores = cosines.max(axis=1).clip(0, 1).round(9)
            yield pa.StructArray.from_arrays(
                [langs, pa.array(scores)], ["lang", "score"]
            )

    predictions = with_passthrough_columns(
        limit_arrow_batch_size(docs), predict_language("text").alias("guess")
    )
    return restore_passthrough_columns(
        predictions, lang_pred=col("guess.lang"), score=col("guess.score")
    )
