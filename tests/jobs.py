"""Look up a job function by name across the job modules."""

import importlib

JOB_MODULES = [
    "quarry.plans.building_blocks",
    "quarry.plans.academic.reports",
    "quarry.plans.academic.records",
    "quarry.plans.academic.groups",
    "quarry.plans.academic.facts",
    "quarry.plans.academic.hierarchy",
    "quarry.plans.academic.approx",
    "quarry.plans.academic.models",
    "quarry.plans.academic.quality",
    "quarry.plans.academic.checking",
    "quarry.plans.films.prepare",
    "quarry.plans.films.charts",
    "quarry.plans.indicators.collections",
    "quarry.plans.indicators.analysis",
    "quarry.plans.indicators.revisions",
    "quarry.streaming.enrolments",
    "quarry.streaming.films",
    "quarry.streaming.collections",
]


def find_job(name):
    for module_name in JOB_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)
