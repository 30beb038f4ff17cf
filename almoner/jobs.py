"""Job registry. A job takes a SparkSession, a directory of raw tables and options, and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# Every public function defined in these modules is registered as a job.
JOB_MODULES = (
    "almoner.plans.crm.jobs",
    "almoner.plans.crm.steps",
    "almoner.plans.campaigns.jobs",
    "almoner.plans.donors.jobs",
    "almoner.plans.contacts.jobs",
    "almoner.plans.skills.jobs",
    "almoner.plans.skills.steps",
    "almoner.plans.accounts.jobs",
    "almoner.plans.clients.jobs",
    "almoner.plans.stations.jobs",
    "almoner.plans.nonprofits.jobs",
    "almoner.streaming.jobs",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by subject area."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(importlib.import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
