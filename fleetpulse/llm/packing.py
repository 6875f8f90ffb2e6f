"""Pack tokenized documents into training sequences using bounded-space online best fit.

Only documents longer than a sequence are split. Each piece goes into the open sequence with the
least free space that still fits it. The number of open sequences is bounded: when another is needed,
the fullest is closed permanently (Csirik and Johnson, "Bounded Space On-Line Bin Packing", 2001).
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    collect_list,
    concat,
    desc,
    expr,
    floor,
    ifnull,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from fleetpulse.llm.frames import (
    with_passthrough_columns,
    passthrough_col,
    restore_passthrough_columns,
)
from fleetpulse.llm.texts import (
    WHITE_SPACE,
    iter_text_blocks,
    limit_arrow_batch_size,
    get_or_compute,
    pre_tokenize,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Encode in batches to bound memory: tokenizer encodings are many times larger than their ids.
_TOKENIZER_BATCH_SIZE = 1024

# A lane is one independent run of the packer, over this many waves (batches of pieces).
_WAVES_PER_LANE = 4
_LANE_SHIFT = 32


class OpenBins:
    """Best-fit packer with at most `max_open_bins` open bins, indexed by free space.

    `_filed` is a bitmask in which bit n is set if some open bin has exactly n tokens free.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._filed = self._open = self._begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit into {self._capacity}"
            )
        free_space = self._least_space(length)
        if free_space is not None:
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(self._least_space(0))
            bin_id, free_space = self._begun, self._capacity
            self._begun += 1
        if free_space > length:
            self._by_space[free_space - length].append(bin_id)
            self._filed |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _least_space(self, min_space: int) -> int | None:
        fit_mask = self._filed >> min_space
        return min_space + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None

    def _take(self, free_space: int) -> int:
        bin_ids = self._by_space[free_space]
        if len(bin_ids) == 1:
            self._filed ^= 1 << free_space
        self._open -= 1
        return bin_ids.pop()


def _ignored_separators(tokenizer: Tokenizer) -> str:
    """Return the whitespace characters that end a word without producing a token.

    Words separated by these characters can be encoded independently.
    """

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def is_ignored(separator: str) -> bool:
        words = ["th", "e", ".", ".", "1", "1", "'", "s"]
        per_word_ids = [token_id for word in words for token_id in encode(word)]
        return not encode(separator) and encode(separator.join(words)) == per_word_ids

    return "".join(filter(is_ignored, WHITE_SPACE))


def _tokenize_block(
    block: pa.LargeStringArray, tokenizer: Tokenizer, separators: str, cache: dict
) -> list[bytes]:
    """Return the token ids of each text. With `separators`, encodings are cached per word."""

    def encode(texts: list[str]) -> pa.Array:
        ids = [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            for batch in batched(texts, _TOKENIZER_BATCH_SIZE)
            for encoding in tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.large_binary())

    if not separators:
        return encode(block.to_pylist()).to_pylist()
    words, text_offsets = pre_tokenize(block, separators)
    ids = get_or_compute(
        cache, pc.ascii_ltrim(words.dictionary, separators), encode
    ).take(words.indices)
    ids_by_text = pa.LargeListArray.from_arrays(text_offsets, ids)
    return pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary())).to_pylist()


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split into pieces of up to `capacity` tokens.

    Returns doc_id, piece (zero-based), start (token offset in the document), length and `ids`
    (little-endian uint32). A null or empty text yields only `end_id`. Each row produces its own
    pieces, even if its `doc_id` is null or duplicated. Columns in `keep_cols` are passed through.
    """
    # Python workers reuse their copy of a broadcast across tasks, so the word cache persists too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_file).read_bytes(), {})
    )
    end_marker = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize

    @arrow_udf("array<binary>")
    def tokenize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer_json, cache = tokenizer_broadcast.value
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        separators = _ignored_separators(tokenizer)
        for block in (block for texts in batches for block in iter_text_blocks(texts)):
            encoded_docs = (
                ids + end_marker
                for ids in _tokenize_block(block, tokenizer, separators, cache)
            )
            doc_pieces = [
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in encoded_docs
            ]
            yield pa.array(doc_pieces, pa.list_(pa.binary()))

    exploded_pieces = posexplode_outer(tokenize_udf("text")).alias("piece", "ids")
    pieces = limit_arrow_batch_size(docs).select("doc_id", *keep_cols, exploded_pieces)
    return pieces.selectExpr(
        *("doc_id", "piece", f"piece * {capacity}L AS start"),
        *(
            f"octet_length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
            "ids",
            *keep_cols,
        ),
    )


def pack_best_fit(
    pieces: DataFrame,
    capacity: int,
    open_bins: int = 4096,
    documents: int | None = None,
    order: str | None = None,
) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces` (doc_id, piece, length from 1 to `capacity`).

    Pieces are hash-partitioned into waves of about `open_bins` documents, so input order does not
    matter, very long documents cause no skew, and task retries are deterministic. Each wave is
    sorted by descending length so that short pieces fill the gaps; ties are broken by doc_id and
    piece. Each row is packed once, including duplicates. Passing the number of `documents` avoids
    an extra pass to count them.

    If `order` names a zero-based document index column, waves are contiguous ranges of it instead.
    Sequence ids then follow that order across waves, which preserves a curriculum. Nulls sort first.
    """
    if documents is None:
        documents = pieces.filter("piece = 0").count()
    num_waves = max(1, math.ceil(documents / open_bins))
    num_lanes = math.ceil(num_waves / _WAVES_PER_LANE)
    num_partitions = min(
        num_lanes, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sort_cols = ["wave", desc("length"), "doc_id", "piece"]
    if order is None:
        wave_id = pmod(xxhash64("doc_id", "piece", "length"), lit(num_waves))
    else:
        wave_id = floor(
            ifnull(order, lit(0)) / max(1, math.ceil(documents / num_waves))
        )
        sort_cols.append(passthrough_col(order))
    sorted_pieces = (
        with_passthrough_columns(
            pieces, "doc_id", "piece", "length", wave_id.alias("wave")
        )
        .withColumn("lane", expr(f"int(wave DIV {_WAVES_PER_LANE})"))
        .repartitionById(num_partitions, "lane")
        .sortWithinPartitions(sort_cols)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane = bins = None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            rows = zip(batch["lane"].to_pylist(), batch["length"].to_pylist())
            for row_index, (lane, length) in enumerate(rows):
                if lane != current_lane:
                    current_lane = lane
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                placements[:, row_index] = (lane << _LANE_SHIFT) + bin_id, offset
            sequence_ids, offsets = map(pa.array, placements)
            yield batch.append_column("sequence_id", sequence_ids).append_column(
                "offset", offsets
            )

    schema = (
        StructType([*sorted_pieces.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return restore_passthrough_columns(
        limit_arrow_batch_size(sorted_pieces).mapInArrow(pack_partition, schema),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token `ids` and `spans` marking document boundaries."""
    pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    spans = transform("pieces", lambda piece: piece.dropFields("ids"))
    grouped = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return grouped.select(
        "sequence_id", concatenated_ids.alias("ids"), spans.alias("spans")
    )
