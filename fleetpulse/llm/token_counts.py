"""Exact SentencePiece token counts that skip encoding for most of the text.

Before the job runs, the vocabulary is analyzed to find the separators that no token crosses, where
text can safely be split into pre-tokens, and the pieces that encode to a single token. Pre-tokens
matching those pieces count as 1 by lookup. Only the rest are encoded, once per Python worker.
"""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, lit, replace, when
from sentencepiece import SentencePieceProcessor

from fleetpulse.llm.texts import (
    WHITE_SPACE,
    iter_text_blocks,
    limit_arrow_batch_size,
    get_or_compute,
    pre_tokenize,
)

# SentencePiece's whitespace marker. It is also treated as a space when it appears in the input.
_SPACE_MARK = "▁"

# An arbitrary word that absorbs the leading space the model prepends to its input.
_DUMMY_PREFIX = "a"


@dataclass(frozen=True)
class Shortcut:
    """A serialized model, the separators it is safe to split before, and its single-token pieces."""

    model: bytes
    separators: str
    whole_tokens: tuple[str, ...]

    @classmethod
    def prove(cls, model_path: str) -> "Shortcut":
        """Load a model, raising `ValueError` if its counts are not additive over pre-tokens."""
        model = Path(model_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        token_ids = range(processor.vocab_size())
        if not _preserves_text(processor) or not any(map(processor.is_byte, token_ids)):
            raise ValueError(
                f"{model_path} must keep texts unchanged and fall back on bytes"
            )
        pieces = [
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            for token_id in token_ids
        ]
        separators = _find_safe_separators(pieces)
        if " " not in separators:
            raise ValueError(f"{model_path} has tokens that reach across words")
        candidates = [piece for piece in pieces if piece[0] in separators]
        counts = _count_tokens_in_context(processor, candidates).to_pylist()
        return cls(
            model, separators, tuple(s for s, n in zip(candidates, counts) if n == 1)
        )


def _preserves_text(processor: SentencePieceProcessor) -> bool:
    """Check that normalization only prepends a space, testing every Unicode character."""
    characters = map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1)))
    text = f"  {''.join(characters)}  "
    return processor.normalize(text) == f" {text}".replace(" ", _SPACE_MARK)


def _find_safe_separators(pieces: list[str]) -> str:
    """Return the whitespace characters that never follow a non-separator in a vocabulary piece."""
    separators = WHITE_SPACE
    while separators:
        boundary_pattern = re.compile(f"[^{separators}]([{separators}])")
        unsafe_separators = {
            char for piece in pieces for char in boundary_pattern.findall(piece)
        }
        if not unsafe_separators:
            break
        separators = "".join(
            char for char in separators if char not in unsafe_separators
        )
    return separators


def _count_tokens_in_context(
    processor: SentencePieceProcessor, spans: list[str]
) -> pa.Array:
    """Count the tokens in each pre-token as it would be encoded mid-text."""
    prefix_ids, *encoded = processor.encode(
        [_DUMMY_PREFIX + span for span in ("", *spans)], num_threads=1
    )
    return pa.array(
        [len(token_ids) - len(prefix_ids) for token_ids in encoded], pa.int64()
    )


def with_token_counts(docs: DataFrame, tokenizer: Shortcut) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text`, excluding BOS and EOS tokens.

    Null or empty text counts as 0. All rows are preserved, including duplicates.
    """
    separators = tokenizer.separators
    # Python workers reuse their copy of a broadcast across tasks, so the count cache persists too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer.model, tokenizer.whole_tokens, {})
    )

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, whole_tokens, cache = broadcast_state.value
        count_span_tokens = partial(
            _count_tokens_in_context, SentencePieceProcessor(model_proto=model)
        )
        whole_tokens = pa.array(whole_tokens, pa.large_string())
        for block in (block for texts in batches for block in iter_text_blocks(texts)):
            spans, offsets = pre_tokenize(block, separators)
            unmatched_indices = pc.indices_nonzero(
                pc.invert(pc.is_in(spans.dictionary, whole_tokens))
            )
            counts = np.ones(len(spans.dictionary), np.int64)
            counts[unmatched_indices.to_numpy()] = get_or_compute(
                cache, spans.dictionary.take(unmatched_indices), count_span_tokens
            )
            cumulative_counts = np.cumulative_sum(
                counts[spans.indices.to_numpy()], include_initial=True
            )
            yield pa.array(np.diff(cumulative_counts[offsets]))

    normalized_text = replace("text", lit(_SPACE_MARK), lit(" "))
    prefixed_text = when(col("text") != "", concat(lit(" "), normalized_text))
    return limit_arrow_batch_size(docs).withColumn(
        "n_tokens", count_tokens(prefixed_text)
    )
