"""Evaluate user-defined alert conditions on KPI samples.

All rules compile to one projection, so samples are scanned once regardless of the rule count. A
condition matches if it is blank, true, or a number with an absolute value of at least 1. A
condition that fails to compile is logged and never matches; one that raises an error on a row is
false for that row. Neither failure affects the other rules.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import BooleanType, NullType, NumericType, StructType

from fleetpulse.config import Rule
from fleetpulse.operators.kpis import Kpi

logger = logging.getLogger(__name__)

REPORT_CONDITION = "report_condition"
HOST_CONDITION = "host_condition"

# Conditions are resolved in a separate session, where division by zero and invalid casts return
# null. Forcing codegen makes dry runs compile every branch, even those the dry-run row skips.
_LENIENT_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.factoryMode": "CODEGEN_ONLY",
}


class InvalidConditionError(ValueError):
    """A condition has invalid syntax, references an unknown column or is not boolean or numeric."""


def enabled(rules: Iterable[Rule]) -> list[Rule]:
    return [rule for rule in rules if rule.enabled]


def get_referenced_kpis(kpis: Iterable[Kpi], rules: Iterable[Rule]) -> list[Kpi]:
    """Return the KPIs referenced by the rules; only these need to be computed."""
    tokens = {
        token
        for rule in rules
        for token in re.findall(r"\w+", rule.report_condition.lower())
    }
    return [kpi for kpi in kpis if kpi.name in tokens]


@lru_cache(maxsize=8)
def _lenient_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in _LENIENT_CONF.items():
        session.conf.set(key, value)
    return session


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return `df` bound to another session, preserving its already resolved expressions."""
    view_name = f"fleetpulse_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def _translate_spark_errors() -> Iterator[None]:
    """Re-raise Spark errors as a one-line `InvalidConditionError` and suppress PySpark's log."""
    pyspark_logger = PySparkLogger.getLogger("SQLQueryContextLogger")

    def suppress_record(_record: logging.LogRecord) -> bool:
        return False

    pyspark_logger.addFilter(suppress_record)
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        cause = getattr(error, "java_exception", error)
        raise InvalidConditionError(str(cause).strip().splitlines()[0]) from error
    finally:
        pyspark_logger.removeFilter(suppress_record)


def _build_dry_run_row(session: SparkSession, schema: StructType) -> DataFrame:
    """Build one row with dummy values for scalar columns that Spark cannot constant-fold."""
    values = {
        field.name: isinstance(field.dataType, BooleanType) or 1 for field in schema
    }
    json_col = concat(lit(json.dumps(values)), expr("space(int(id))"))
    return session.range(0, 1, numPartitions=1).select(
        inline(array(from_json(json_col, schema)))
    )


def compile_condition(condition: str, df: DataFrame) -> str:
    """Compile a condition to a SQL predicate on `df` that returns null on evaluation errors."""
    if not condition.strip():
        return "true"
    predicate = f"nanvl(abs(double((\n{condition}\n))), 0D) >= 1"
    with _translate_spark_errors():
        types = [field.dataType for field in df.selectExpr(condition).schema]
        if len(types) != 1 or not isinstance(
            types[0], BooleanType | NumericType | NullType
        ):
            raise InvalidConditionError(
                "the result is neither a truth value nor a number"
            )
        # Require a row-level expression: filters reject aggregates, windows and generators.
        df.filter(predicate)
    # `try_to_binary` returns null for any error in its argument. The outer `if` stops subexpression
    # elimination from hoisting expressions shared by several rules out of that call.
    encoded_result = f"if(octet_length(source) < 0, '', if({predicate}, '1', ''))"
    return f"octet_length(try_to_binary({encoded_result}, 'utf-8')) = 1"


def _filter_valid_conditions(
    conditions: Mapping[Rule, str], condition_field: str, dry_run_df: DataFrame
) -> dict[Rule, str]:
    """Return the conditions that pass a dry run, testing in one batch and bisecting on failure."""
    try:
        with _translate_spark_errors():
            [[outcomes]] = dry_run_df.selectExpr(
                f"array({', '.join(conditions.values())})"
            ).collect()
    except InvalidConditionError as error:
        items = list(conditions.items())
        if len(items) > 1:
            halves = items[: len(items) // 2], items[len(items) // 2 :]
            return _filter_valid_conditions(
                dict(halves[0]), condition_field, dry_run_df
            ) | _filter_valid_conditions(dict(halves[1]), condition_field, dry_run_df)
        _log_invalid_condition(items[0][0], condition_field, error)
        return {}
    for rule, outcome in zip(conditions, outcomes):
        if outcome is None:
            _log_invalid_condition(
                rule,
                condition_field,
                "it fails on a trial row, and does not hold where it fails",
            )
    return dict(conditions)


def _log_invalid_condition(rule: Rule, condition_field: str, reason: object) -> None:
    logger.warning(
        "rule %d: its %s cannot be evaluated: %s", rule.rule_id, condition_field, reason
    )


def _with_outcomes(
    df: DataFrame, rules: Sequence[Rule], condition_field: str, scope_df: DataFrame
) -> DataFrame:
    """Add a `condition_field` array of per-rule results. Conditions see only `scope_df` columns."""
    lenient_session = _lenient_session(df.sparkSession)
    dry_run_df, conditions = _build_dry_run_row(lenient_session, scope_df.schema), {}
    for rule in rules:
        try:
            conditions[rule] = compile_condition(
                getattr(rule, condition_field), dry_run_df
            )
        except InvalidConditionError as error:
            _log_invalid_condition(rule, condition_field, error)
    conditions = (
        _filter_valid_conditions(conditions, condition_field, dry_run_df)
        if conditions
        else {}
    )
    outcomes = ", ".join(f"({conditions.get(rule, 'false')}) IS TRUE" for rule in rules)
    column = f"CAST(array({outcomes}) AS ARRAY<BOOLEAN>) AS {condition_field}"
    return _rebind_to_session(
        _rebind_to_session(df, lenient_session).selectExpr("*", column), df.sparkSession
    )


def _evaluate_report_conditions(
    report: DataFrame, rules: Sequence[Rule], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Evaluate report conditions, hiding passthrough columns from rules in the `_sample` struct."""
    outcomes = _with_outcomes(
        report, rules, REPORT_CONDITION, report.drop("prev_ts", *passthrough_cols)
    )
    sample = struct("id", "prev_ts", *passthrough_cols).alias("_sample")
    return outcomes.select("source", "ts", sample, REPORT_CONDITION)


def _evaluate_host_conditions(
    outcomes: DataFrame, facts: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Evaluate host conditions, using null facts for samples with no exact timestamp match."""
    joined_df = outcomes.join(
        facts.dropDuplicates(["ts", "source"]), ["ts", "source"], "left"
    )
    return _with_outcomes(joined_df, rules, HOST_CONDITION, facts)


def _zip_with_rule_ids(rules: Sequence[Rule], *array_cols: str) -> Column:
    ids = lit([rule.rule_id for rule in rules]).cast("array<bigint>")
    return arrays_zip(ids.alias("rule_id"), *array_cols)


def evaluate(report: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return one row per sample and enabled rule, with the report condition result in `holds`."""
    rules = enabled(rules)
    return (
        _evaluate_report_conditions(report, rules)
        .select(
            "source",
            "ts",
            "_sample.id",
            inline(_zip_with_rule_ids(rules, REPORT_CONDITION)),
        )
        .selectExpr("source", "ts", "rule_id", "id", f"{REPORT_CONDITION} AS holds")
    )


def evaluate_guarded(
    report: DataFrame, facts: DataFrame, rules: Iterable[Rule]
) -> DataFrame:
    """Evaluate report and host conditions per sample and enabled rule; `firing` requires both."""
    rules = enabled(rules)
    return (
        _evaluate_host_conditions(
            _evaluate_report_conditions(report, rules), facts, rules
        )
        .select(
            "source",
            "ts",
            inline(_zip_with_rule_ids(rules, REPORT_CONDITION, HOST_CONDITION)),
        )
        .toDF("source", "ts", "rule_id", "report_holds", "host_holds")
        .withColumn("firing", col("report_holds") & col("host_holds"))
    )


def verdicts(
    report: DataFrame,
    facts: DataFrame,
    rules: Iterable[Rule],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one narrow row per sample, with `passthrough_cols` and the `fired` rule ids."""
    rules = enabled(rules)
    outcomes = _zip_with_rule_ids(rules, REPORT_CONDITION, HOST_CONDITION)
    fired = F.filter(
        outcomes, lambda rule: rule[REPORT_CONDITION] & rule[HOST_CONDITION]
    )
    return _evaluate_host_conditions(
        _evaluate_report_conditions(report, rules, passthrough_cols), facts, rules
    ).select("source", "ts", "_sample.*", fired["rule_id"].alias("fired"))
