"""Job registry used by the CLI and by schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast.models import previews
from holdfast.plans import (
    corrections,
    csv_load,
    monthly_close,
    refresh,
    snapshots,
    tables,
    tested_build,
    usage_delivery,
)
from holdfast.prediction import churn, odds, preparation, segments, signals, workload
from holdfast.quality import audits, suites, usage_keys
from holdfast.reports import (
    beta,
    churn_causes,
    engagement,
    estimates,
    lifetime_value,
    plan_changes,
    retention,
    revenue,
    revenue_movements,
    support,
    trials,
)
from holdfast.streaming import activity, alerts, mrr, usage

Job = Callable[..., DataFrame]

_TOPICS = {
    "Warehouse": (refresh, tested_build, tables, previews),
    "Deliveries and history": (
        csv_load,
        corrections,
        monthly_close,
        usage_delivery,
        snapshots,
    ),
    "Data quality": (suites, usage_keys, audits),
    "Revenue": (revenue, revenue_movements, lifetime_value, trials, plan_changes),
    "Churn": (retention, churn_causes),
    "Product usage": (engagement, beta, estimates),
    "Support": (support,),
    "Streaming": (usage, activity, alerts, mrr),
    "Prediction": (preparation, signals, churn, odds, workload, segments),
}


def _discover_jobs(module: ModuleType) -> list[Job]:
    """Return the public functions defined in ``module`` whose first two parameters are ``spark`` and ``source``."""
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    ]


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


JOBS_BY_TOPIC: dict[str, list[Job]] = {
    topic: [job for module in modules for job in _discover_jobs(module)]
    for topic, modules in _TOPICS.items()
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}

# These jobs return one row per declared check, with the outcome in the ``status`` column.
VALIDATION_JOBS = (
    tested_build.warehouse_tested_build,
    tested_build.warehouse_repaired_build,
    suites.staging_data_tests,
    suites.intermediate_data_tests,
    suites.warehouse_data_tests,
    suites.data_test_results,
    usage_keys.usage_key_severity_check,
)
