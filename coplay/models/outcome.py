"""The result of a model job: scored rows and evaluation metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame

from coplay.sources import files
from coplay.sources.workspace import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """The scored ``rows`` of a model job and its evaluation ``report``."""

    rows: DataFrame
    report: dict[str, Any]


def finalize_result(
    df: DataFrame, report: dict[str, Any], output_dir: str
) -> ModelResult:
    """Log the report, write it to ``report.json`` in ``output_dir``, and return the job result."""
    log.info("%s: %s", output_dir, report)
    files.write_text(
        df.sparkSession, f"{output_dir}/report.json", json.dumps(report, indent=2)
    )
    return ModelResult(df, report)


def model_job(job: Callable[..., ModelResult]) -> Callable[..., ModelResult]:
    """Decorate a job to clean up its intermediate tables, except those backing its result rows."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> ModelResult:
        with scratch_scope() as keep:
            result = job(*args, **kwargs)
            keep(result.rows)
        return result

    return wrapper
