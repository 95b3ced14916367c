"""Run data quality checks on the event log before it is used for training."""

import logging

from pyspark.sql import DataFrame

from slateworks.operators.quality import Thresholds, log_checks
from slateworks.workspace import materialize

logger = logging.getLogger(__name__)


class InvalidLogError(Exception):
    """Raised when the event log fails at least one data quality check."""


def validate_log(
    events: DataFrame,
    catalog: DataFrame,
    thresholds: Thresholds = Thresholds(),
    strict: bool = True,
) -> DataFrame:
    """Run and log every check, and return the report. If ``strict``, raise :class:`InvalidLogError` on any failure."""
    report = materialize(log_checks(events, catalog, thresholds), "log-checks")
    checks = report.collect()
    for name, metric_value, passed in checks:
        level, status = (
            (logging.INFO, "passed") if passed else (logging.WARNING, "failed")
        )
        logger.log(level, "check %s %s: %s", name, status, metric_value)
    failed_checks = [
        check.check_name
        for check in checks
        if not check.passed and check.check_name != "overall"
    ]
    if strict and failed_checks:
        raise InvalidLogError(
            f"The event log failed these checks: {', '.join(failed_checks)}."
        )
    return report
