"""Job registry. A job is a public function in a job module that takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gablemart.plans.crosswalks import appraisals
from gablemart.plans.crosswalks import audits as crosswalk_audits
from gablemart.plans.geography import neighbors, towns
from gablemart.plans.history import refresh, revisions, snapshots, staging
from gablemart.plans.markets import areas, listings, prices, sales
from gablemart.plans.models import outlook, phases, profiles, sale_prices
from gablemart.plans.quality import audits as source_audits
from gablemart.plans.quality import drift
from gablemart.plans.series import comparisons, paths
from gablemart.plans.sketches import summaries
from gablemart.plans.steps import combining, rows, storing
from gablemart.plans.warehouse import jobs as warehouse
from gablemart.plans.warehouse import releases
from gablemart.sources import inspection, scans
from gablemart.streaming import landing, matching
from gablemart.streaming import listings as listing_streams
from gablemart.streaming import sales as sale_streams

JOB_MODULES = {
    "warehouse": (warehouse, releases),
    "downloads": (landing, scans, inspection),
    "history": (snapshots, refresh, revisions, staging),
    "quality": (source_audits, drift),
    "crosswalks": (crosswalk_audits, appraisals),
    "markets": (prices, areas, sales, listings),
    "value series": (paths, comparisons),
    "geography": (neighbors, towns),
    "streams": (sale_streams, listing_streams, matching),
    "sketches": (summaries,),
    "models": (profiles, outlook, sale_prices, phases),
    "single steps": (rows, combining, storing),
}


def _is_job(name: str, member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in the given modules, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(name, member, module.__name__)
    }


JOBS = discover_jobs(
    *(module for modules in JOB_MODULES.values() for module in modules)
)
