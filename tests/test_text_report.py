"""Compare text reports against the same template rendered row by row in Python."""

import random
from datetime import UTC, timedelta
from decimal import ROUND_HALF_UP, Decimal
from string import Formatter

from fleetpulse.operators.kpis import get_required_metrics
from fleetpulse.operators.text_report import REPORTED_KPIS, TEMPLATE, render_text_report
from tests.building import DAY, make_history, collect_sorted


class ReferenceRenderer(Formatter):
    def format_field(self, value, format_spec: str) -> str:
        if value is None:
            return "N/A"
        if format_spec == "time":
            return f"{value.astimezone(UTC):%Y-%m-%d %H:%M:%S}"
        if format_spec == "span":
            days, seconds = divmod(abs(value), DAY)
            return (
                f"{'-' if value < 0 else ''}{days}d {timedelta(seconds=seconds)!s:0>8}"
            )
        if format_spec == "mib":
            return str((Decimal(value) / 2**20).quantize(Decimal("0.1"), ROUND_HALF_UP))
        return f"{Decimal(str(value)):z.{format_spec}f}" if format_spec else str(value)

    def report(self, row: dict) -> str:
        catchup_seconds = row["estimated_slave_catchup_seconds"]
        eta = (
            None
            if catchup_seconds is None
            else row["ts"] + timedelta(seconds=catchup_seconds)
        )
        return self.format(TEMPLATE, **row, eta=eta)


def test_reports_render_all_kpis_with_nulls_zeros_and_restarts(spark):
    rng = random.Random(1)
    metrics = sorted(get_required_metrics(REPORTED_KPIS))

    def random_value() -> int | None:
        return rng.choice([None, 0, rng.randrange(100), rng.randrange(10**7)])

    rows = [
        ("d'b {1}", n * 1000, n, *(random_value() for _ in metrics)) for n in range(40)
    ]
    rows += [("blank", n * DAY, n, *[None] * len(metrics)) for n in range(2)]
    kpi_table = (
        make_history(spark, " ".join(metrics), rows)
        .report(REPORTED_KPIS, ["sample"])
        .toArrow()
    )
    expected = sorted(
        (ReferenceRenderer().report(row),) for row in kpi_table.to_pylist()
    )
    assert (
        collect_sorted(render_text_report(spark.createDataFrame(kpi_table)), "report")
        == expected
    )
