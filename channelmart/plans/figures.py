"""Metrics reporting for jobs and models."""

from __future__ import annotations

import json
import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions.times import timestamp_literal
from channelmart.sources.warehouse import Step
from channelmart.tables import JOB_REPORTS

log = logging.getLogger(__name__)


def report_metrics(
    step: Step, title: str, summary: DataFrame, run_time: datetime
) -> None:
    """Append each row of a small summary to ``job_reports`` as a JSON object, and log it."""
    metrics = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    report = summary.select(timestamp_literal(run_time), F.lit(title), metrics).toDF(
        *JOB_REPORTS.columns
    )
    for row in step.append(JOB_REPORTS, report).collect():
        log_metrics(title, json.loads(row.figures))


def log_metrics(title: str, metrics: dict[str, object]) -> None:
    log.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
