"""Remove lines shared by many documents, using an incrementally built index.

A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased. The index
stores the document count of each key's 128-bit hash in sorted runs: Parquet tables that are all
bucketed and sorted by the hash, so Spark can merge and join them without another shuffle. Each
batch is anti-joined with the already frequent keys, and the rest are written as a new run.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    col,
    collect_set,
    count,
    flatten,
    ifnull,
    inline,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fleetpulse.functions.text import text_literal
from fleetpulse.llm.frames import (
    with_passthrough_columns,
    passthrough_col,
    restore_passthrough_columns,
)
from fleetpulse.llm.texts import iter_utf8, limit_arrow_batch_size
from fleetpulse.operators.skew import salted_join
from fleetpulse.session import create_scratch_dir, staged
from fleetpulse.sources.files import FileSystem

_RUN_SCHEMA = "key binary, documents bigint"
_STATES = "_states"


@dataclass(frozen=True)
class LinePolicy:
    """Keys of at least `min_length` code points in at least `min_documents` rows are frequent."""

    min_documents: int = 10
    min_length: int = 1


@dataclass(frozen=True)
class IndexRun:
    name: str
    level: int
    batches: int


def _row_fingerprint() -> Column:
    """Build a join key whose matching rows have the same lines, even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")


def hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row per distinct line `key` per document, with its 0-based line `numbers`."""

    def hash_text_lines(text: bytes) -> list[tuple[bytes, list[int]]]:
        line_numbers = defaultdict(list)
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                line_numbers[xxh3_128_digest(key)].append(line_number)
        return list(line_numbers.items())

    @arrow_udf("array<struct<key: binary, numbers: array<int>>>")
    def extract_keys(texts: pa.Array) -> pa.Array:
        arrow_type = pa.list_(
            pa.struct({"key": pa.binary(), "numbers": pa.list_(pa.int32())})
        )
        return pa.array(list(map(hash_text_lines, iter_utf8(texts))), arrow_type)

    return limit_arrow_batch_size(docs).select(
        _row_fingerprint(), inline(extract_keys("text"))
    )


class LineIndex:
    """A line frequency index stored as sorted runs in `folder`, as of the last committed batch.

    Level 0 has one run per batch. Once there are `fanout` runs, they are compacted into the single
    run of level 1. Level n is compacted into the next once it holds `fanout ** (n + 1)` batches.
    `policy` and `buckets` apply only to a new index; `buckets` defaults to the number of shuffle
    partitions. Runs superseded by compaction remain on disk and are listed by `unreferenced`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: LinePolicy = LinePolicy(),
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError(f"the fanout must be at least 2, not {fanout}")
        self._spark = spark
        self._files = FileSystem(spark, folder)
        self._fanout = fanout
        state_files = [
            name for name in self._files.names(_STATES) if name.endswith(".json")
        ]
        state = (
            json.loads(self._files.read_text(f"{_STATES}/{state_files[-1]}"))
            if state_files
            else {}
        )
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.policy = LinePolicy(**state["policy"]) if state else policy
        self.buckets: int = state.get("buckets", buckets)
        self.batches: list[str] = state.get("batches", [])
        self.runs = [IndexRun(**run) for run in state.get("runs", [])]

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Add a batch's `hash_lines` output to the index. A repeated `batch_id` is a no-op.

        The batch is committed when its state file appears, so an interrupted job can be retried.
        """
        if batch_id in self.batches:
            return
        new_counts = self._counts(lines).join(self._frequent(), "key", "anti")
        runs = self._compacted(
            [*self.runs, self._write(new_counts, level=0, batches=1)]
        )
        batches = [*self.batches, batch_id]
        state = {
            "policy": asdict(self.policy),
            "buckets": self.buckets,
            "batches": batches,
            "runs": list(map(asdict, runs)),
        }
        self._files.create_text(
            f"{_STATES}/{len(batches):012d}.json", json.dumps(state)
        )
        self.batches, self.runs = batches, runs

    def stripped(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove the currently frequent lines from `docs`, given their `hash_lines` output."""
        frequent_keys = self._counts(lines).join(self._frequent(), "key", "semi")
        frequent_keys = staged(frequent_keys.withColumnRenamed("documents", "members"))
        dropped_lines = (
            salted_join(lines, frequent_keys, "key", "identity")
            .groupBy("identity")
            .agg(flatten(collect_set("numbers")).alias("dropped"))
        )

        def rebuild_text(text_lines: Column) -> Column:
            line_numbers = array_except(
                sequence(lit(0), size(text_lines) - 1), "dropped"
            )
            return array_join(transform(line_numbers, lambda i: text_lines[i]), "\n")

        text = passthrough_col("text")
        text_lines = split(ifnull(text, lit("")), "\n")
        # Wrap the lines in a single-element array so the text is split once, not once per line.
        rebuilt_text = transform(array(text_lines), rebuild_text)[0]
        return restore_passthrough_columns(
            with_passthrough_columns(docs, _row_fingerprint()).join(
                dropped_lines, "identity", "left"
            ),
            text=when(col("dropped").isNull(), text).otherwise(rebuilt_text),
            n_lines=size(text_lines).cast("long"),
            n_dropped=ifnull(array_size("dropped"), lit(0)).cast("long"),
        )

    def unreferenced(self) -> list[str]:
        """List the directories of runs that were superseded by compaction or never committed."""
        unused = set(self._files.names()) - {_STATES, *(run.name for run in self.runs)}
        return sorted(f"{self._files.root}/{name}" for name in unused)

    def _counts(self, lines: DataFrame) -> DataFrame:
        counts = lines.groupBy("key").agg(count("*").alias("documents"))
        return counts.repartition(self.buckets, "key")

    def _frequent(self) -> DataFrame:
        is_frequent = col("documents") >= self.policy.min_documents
        return self._merged(self.runs).filter(is_frequent).select("key").hint("merge")

    def _merged(self, runs: Sequence[IndexRun]) -> DataFrame:
        if not runs:
            return self._spark.createDataFrame([], _RUN_SCHEMA).limit(0)
        return (
            self._read(runs).groupBy("key").agg(F.sum("documents").alias("documents"))
        )

    def _compacted(self, runs: list[IndexRun]) -> list[IndexRun]:
        def count_batches_up_to(level: int) -> int:
            return sum(run.batches for run in runs if run.level <= level)

        level = 0
        while count_batches_up_to(level) >= self._fanout ** (level + 1):
            level += 1
        if level == 0:
            return runs
        merged = self._merged([run for run in runs if run.level <= level])
        higher_level_runs = [run for run in runs if run.level > level]
        return [
            *higher_level_runs,
            self._write(merged, level, count_batches_up_to(level)),
        ]

    # Spark only tracks bucketing in its catalog, so runs are registered there temporarily.
    # They are external tables, so dropping them does not delete their files.

    def _write(self, entries: DataFrame, level: int, batches: int) -> IndexRun:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self.buckets, "key").sortBy("key")
        writer.saveAsTable(name, "parquet", path=f"{self._files.root}/{name}")
        self._spark.sql(f"DROP TABLE {name}")
        return IndexRun(name, level, batches)

    def _read(self, runs: Sequence[IndexRun]) -> DataFrame:
        """Read the runs as one bucketed table, so each task reads the same bucket of every run."""
        path_glob = f"{self._files.root}/{{{','.join(run.name for run in runs)}}}"
        name = f"line_run_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (key) SORTED BY (key) INTO {self.buckets} BUCKETS "
            f"LOCATION {text_literal(path_glob)}"
        )
        try:
            return self._spark.table(name)
        finally:
            self._spark.sql(f"DROP TABLE {name}")


def remove_frequent_lines(
    docs: DataFrame, policy: LinePolicy = LinePolicy(), batches: int = 4
) -> DataFrame:
    """Remove lines with a frequent key from every `text`, and add `n_lines` and `n_dropped`.

    All of `docs` (doc_id, text) is added to a new index in `batches` before any line is dropped,
    so the result does not depend on document order or on the number of batches.

    Every row is preserved and counts as a document, including duplicates and rows with a null id.
    A null or empty text counts as one empty line and is left unchanged. If all lines of a text are
    removed, it becomes empty.
    """
    index = LineIndex(
        docs.sparkSession, create_scratch_dir(docs.sparkSession, "lines"), policy
    )
    lines = staged(hash_lines(docs, policy.min_length))
    batch_col = pmod(xxhash64("identity"), lit(batches))
    for batch_id in range(batches):
        index.add(str(batch_id), lines.filter(batch_col == batch_id))
    return index.stripped(docs, lines)
