"""Sampling pipelines: draw a customer sample, compare it with the full table and check it.

``sample_and_validate`` returns the sample even when a check fails: a failure
only raises a ``UserWarning``. The drift and health reports are small tables
delivered beside the sample.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.quality import DEFAULT_MIN_DEPARTMENTS, failed_checks, health_report, representativeness
from cartlens.operators.sampling import DEFAULT_SAMPLE_SIZE, DEFAULT_SEED, sample_customers
from cartlens.plans.purchase import purchase_lines_from
from cartlens.plans.workspace import materialize, run_folder


class SampleCheckWarning(UserWarning):
    """A drift or health check failed on a customer sample."""


@dataclass
class CheckedSample:
    """A customer sample with its drift row, its health report and the failed checks."""

    sample: DataFrame
    representativeness: DataFrame
    health: DataFrame
    failed: list[str]


def sample_and_validate(
    lines: DataFrame,
    n: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    min_departments: int = DEFAULT_MIN_DEPARTMENTS,
    check: bool = True,
) -> CheckedSample:
    """Sample ``n`` customers, report drift against ``lines`` and health of the sample.

    With ``check`` the two reports are computed (two small jobs) and a warning
    names every failed check; the sample rows are never changed by a check.
    """
    sample = sample_customers(lines, n, seed)
    drift = representativeness(lines, sample)
    health = health_report(sample, min_departments)
    failed: list[str] = []
    if check:
        failed = failed_checks(health, drift)
        if failed:
            warnings.warn(f"customer sample failed checks: {', '.join(failed)}", SampleCheckWarning, stacklevel=2)
    return CheckedSample(sample, drift, health, failed)


def prepare_sample(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    n: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    min_departments: int = DEFAULT_MIN_DEPARTMENTS,
    fmt: str = "parquet",
) -> CheckedSample:
    """From the five inputs under ``root`` to a checked sample written under ``out``.

    Writes ``sample``, ``representativeness`` and ``health`` tables (under a new
    run folder of the checkpoint directory when ``out`` is not given) and
    returns them read back from storage.
    """
    out = out or run_folder(spark, "prepare_sample")
    lines = materialize(purchase_lines_from(spark, root, fmt), f"{run_folder(spark, 'prepare_sample')}/lines")
    sample = materialize(sample_customers(lines, n, seed), f"{out}/sample")
    drift = materialize(representativeness(lines, sample), f"{out}/representativeness")
    health = materialize(health_report(sample, min_departments), f"{out}/health")
    failed = failed_checks(health, drift)
    if failed:
        warnings.warn(f"customer sample failed checks: {', '.join(failed)}", SampleCheckWarning, stacklevel=2)
    return CheckedSample(sample, drift, health, failed)
