"""Registry of jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from keepline.plans.dashboard import mart, pages, selections
from keepline.plans.intake import checks, loading, upserts
from keepline.plans.monitoring import quality, runs
from keepline.plans.retention import buying, churn
from keepline.plans.segments import profiles, scoring
from keepline.plans.training import fitting, preparation, refresh
from keepline.streaming import buyers, revenue, risk

_JOB_MODULES = (
    *(refresh, scoring, profiles, preparation, fitting),
    *(mart, pages, selections, quality, runs, churn, buying),
    *(loading, checks, upserts, buyers, revenue, risk),
)


def _is_job_function(member: object, module_name: str) -> bool:
    """Check for a public function defined in the module whose first parameters are ``spark`` and ``input_dir``."""
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job_function(member, module.__name__)
    }


JOBS = discover_jobs(*_JOB_MODULES)
