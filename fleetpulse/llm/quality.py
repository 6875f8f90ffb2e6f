"""Filter low-quality documents with a rule cascade that short-circuits on the first rejection.

Each rule's cost and selectivity are profiled on a sample. Rules are then ordered greedily by
rejections per second on the documents that pass the earlier rules (Babu et al., "Adaptive Ordering
of Pipelined Stream Filters", 2004). The order affects cost, but not which documents are kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count

from fleetpulse.llm.frames import with_passthrough_columns, restore_passthrough_columns
from fleetpulse.llm.texts import iter_utf8, limit_arrow_batch_size

SYMBOLS = b"#*$%&|<>"


class TextMetrics:
    """Text metrics used by quality rules, computed lazily and cached."""

    def __init__(self, text: bytes):
        self.text = text
        self.words = text.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in all words."""
        return len(b"".join(self.words).decode(errors="replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_upper_words(self) -> int:
        """Number of words with at least one of A-Z and none of a-z."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return list(filter(bytes.strip, self.text.split(b"\n")))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated trigrams, including their first occurrences."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = (
            np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
        )
        return int(np.convolve(is_repeated, [True] * 3).sum())


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[TextMetrics], bool]


BASE_RULES = (
    QualityRule("too_short", lambda m: m.n_words < 50),
    QualityRule("repeated_phrases", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda m: 100 * m.n_symbols > 25 * m.n_words),
    QualityRule("shouting", lambda m: 100 * m.n_upper_words > 50 * m.n_words),
    QualityRule(
        "word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words
    ),
    QualityRule("repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * len(m.lines)),
)


@dataclass(frozen=True)
class RuleOutcome:
    """Document count and per-rule CPU time for sampled documents that fail the same set of rules."""

    rejected: Sequence[bool]
    documents: int
    nanoseconds: Sequence[int]


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_size: int
) -> list[RuleOutcome]:
    """Profile each rule independently on a uniform sample of about `sample_size` full texts."""

    def profile_rule(text: bytes, rule: QualityRule) -> dict:
        metrics = TextMetrics(text)
        start_ns = time.thread_time_ns()
        rejected = bool(rule.rejects(metrics))
        return {"rejected": rejected, "nanoseconds": time.thread_time_ns() - start_ns}

    @arrow_udf("array<struct<rejected: boolean, nanoseconds: long>>")
    def profile_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.list_(
            pa.struct({"rejected": pa.bool_(), "nanoseconds": pa.int64()})
        )
        return pa.array(
            [[profile_rule(text, rule) for rule in rules] for text in iter_utf8(texts)],
            result_type,
        )

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    rule_times = array(
        *(F.sum(col("trials.nanoseconds")[i]) for i in range(len(rules)))
    )
    profiled = sample.select(profile_udf("text").alias("trials"))
    outcomes = profiled.groupBy(col("trials.rejected")).agg(count("*"), rule_times)
    return [RuleOutcome(*row) for row in outcomes.collect()]


def order_rule_cascade(
    rules: Sequence[QualityRule], outcomes: Sequence[RuleOutcome]
) -> list[QualityRule]:
    """Order rules by rejections per unit cost on the documents that reach them. Ties are stable."""

    def rejections_per_cost(rule_index: int) -> tuple[float, int]:
        cost = 1 + sum(outcome.nanoseconds[rule_index] for outcome in outcomes)
        rejections = sum(
            outcome.documents for outcome in outcomes if outcome.rejected[rule_index]
        )
        return rejections / cost, -cost

    remaining_indices = list(range(len(rules)))
    ordered_rules = []
    while remaining_indices:
        best_index = max(remaining_indices, key=rejections_per_cost)
        remaining_indices.remove(best_index)
        ordered_rules.append(rules[best_index])
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best_index]]
    return ordered_rules


def with_quality_verdicts(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first failed rule) and the metrics named in `report`.

    Every `text` is evaluated in full, with null treated as empty. The sample of about `sample_size`
    only determines rule order. That order depends on measured timings, so `rejected_by` may differ
    between runs for a text that fails several rules. All rows are preserved, including duplicates.
    """
    evaluated = _apply_rules(docs, rules, report, sample_size)
    result_cols = {name: col("verdict")[name] for name in (*report, "rejected_by")}
    return restore_passthrough_columns(
        evaluated, **result_cols, kept=result_cols["rejected_by"].isNull()
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_size: int = 2000
) -> DataFrame:
    """Return the rows that `with_quality_verdicts` marks as kept, with their columns unchanged."""
    return restore_passthrough_columns(
        _apply_rules(docs, rules, (), sample_size).filter("verdict.rejected_by IS NULL")
    )


def _apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str],
    sample_size: int,
) -> DataFrame:
    docs = limit_arrow_batch_size(docs)
    cascade = order_rule_cascade(rules, profile_rules(docs, rules, sample_size))

    def evaluate_rules(metrics: TextMetrics) -> tuple:
        rejected_by = next(
            (rule.name for rule in cascade if rule.rejects(metrics)), None
        )
        return rejected_by, *(getattr(metrics, name) for name in report)

    @arrow_udf(", ".join(["rejected_by string", *(f"{name} long" for name in report)]))
    def verdict_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"rejected_by": pa.string(), **dict.fromkeys(report, pa.int64())}
        )
        return pa.array(
            [evaluate_rules(TextMetrics(text)) for text in iter_utf8(texts)],
            result_type,
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return with_passthrough_columns(
        docs, verdict_udf.asNondeterministic()("text").alias("verdict")
    )
