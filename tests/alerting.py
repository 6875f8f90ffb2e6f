"""Alert rules for `random_snapshots` and a row-by-row reference implementation of alerting."""

from itertools import groupby

from fleetpulse.config import Rule
from tests.building import sort_rows

NOTICE_COLUMNS = "source rule_id ts kind start_ts elapsed_minutes"
PENDING_COLUMNS = "source rule_id start_ts end_ts notified_ts"

_RULE_PREDICATES = {
    Rule(1, "threads_running > 4"): lambda threads: threads is not None and threads > 4,
    Rule(2, "threads_running > 1", delay_minutes=10, repetitive=True): (
        lambda threads: threads is not None and threads > 1
    ),
    Rule(3, "threads_running IS NULL", delay_minutes=1): lambda threads: threads
    is None,
    Rule(4, delay_minutes=3000): lambda threads: True,
}
RULES = list(_RULE_PREDICATES)


def compute_expected_alerts(snapshots: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected notices (`NOTICE_COLUMNS`) and open alerts (`PENDING_COLUMNS`)."""
    notices, pending = [], []
    for source, rows in groupby(sort_rows(snapshots), key=lambda row: row[0]):
        samples = [(row[1], row[4]) for row in rows][1:]
        for rule, is_firing in _RULE_PREDICATES.items():
            start_ts = None
            notified_ts = None
            elapsed_minutes = 0
            for ts, threads in samples:
                kind = None
                if is_firing(threads):
                    start_ts = ts if start_ts is None else start_ts
                    elapsed_minutes = (ts - start_ts + 3) // 60
                    if elapsed_minutes >= rule.delay_minutes and (
                        rule.repetitive or not notified_ts
                    ):
                        kind = "repeat" if notified_ts else "raised"
                        notified_ts = ts
                elif notified_ts:
                    kind = "resolved"
                if kind:
                    notices.append(
                        (source, rule.rule_id, ts, kind, start_ts, elapsed_minutes)
                    )
                if not is_firing(threads):
                    start_ts, notified_ts = None, None
            if start_ts is not None:
                pending.append(
                    (source, rule.rule_id, start_ts, samples[-1][0], notified_ts)
                )
    return sort_rows(notices), sort_rows(pending)
