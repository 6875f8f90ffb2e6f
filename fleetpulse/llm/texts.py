"""Word splitting and pre-tokenization utilities for Spark columns and Arrow batches.

A word is a run of characters other than ASCII whitespace. `bytes.split` and `bytes.strip` use exactly
that whitespace and `bytes.lower` changes only A-Z, so tasks operate directly on UTF-8 bytes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MEMO_BYTES = 48 * 2**20


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 16 MB unless already configured. Return `rows` unchanged."""
    if rows.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, 16 * 2**20)
    return rows


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def iter_utf8(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def _offsets(texts: pa.LargeStringArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)


def iter_text_blocks(
    texts: pa.Array, size: int = 2**22, count: int = 2**16
) -> Iterator[pa.LargeStringArray]:
    """Yield blocks of at most `count` texts and `size` bytes to bound a task's working memory.

    Texts are never split: one larger than `size` gets its own block. Null is treated as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets, start = _offsets(texts), 0
    while start < len(texts):
        end_by_size = np.searchsorted(offsets, offsets[start] + size, "right") - 1
        end = min(max(end_by_size, start + 1), start + count)
        yield texts[start:end]
        start = end


def pre_tokenize(
    block: pa.LargeStringArray, separators: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each run of ASCII `separators`, keeping the run with the next pre-token.

    Returns a flat, dictionary-encoded array of pre-tokens and each text's offsets into it.
    """
    offsets = _offsets(block)
    data = block.buffers()[2][offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_separator = np.zeros(256, bool)
    is_separator[list(separators.encode())] = True
    separator_mask = is_separator[np.frombuffer(data, np.uint8)]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = separator_mask[1:] > separator_mask[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return pre_tokens.dictionary_encode(), np.searchsorted(boundaries, offsets)


def get_or_compute(
    cache: dict, keys: pa.Array, compute: Callable[[list[str]], pa.Array]
) -> pa.Array:
    """Look up each distinct key in `cache`, resolving all misses with one call to `compute`.

    A full cache evicts its newer half, since frequent keys tend to be seen first.
    """

    def compute_entries(keys: pa.Array) -> pa.Table:
        return pa.table({"key": keys, "value": compute(keys.to_pylist())})

    cached = cache["table"] if cache else compute_entries(keys[:0])
    if cached.nbytes > _MEMO_BYTES:
        cached = cached.slice(0, len(cached) // 2)
    hits = cached.filter(pc.is_in(cached["key"], keys))
    new_entries = compute_entries(keys.filter(pc.invert(pc.is_in(keys, hits["key"]))))
    cache["table"] = (
        pa.concat_tables([cached, new_entries]) if len(new_entries) else cached
    )
    entries = pa.concat_tables([hits, new_entries])
    return entries["value"].combine_chunks().take(pc.index_in(keys, entries["key"]))
