"""Starloom: hourly star-schema loads, wide tables and aggregates on Apache Spark."""

from starloom.plans.config import StarConfig, load_config
from starloom.plans.star_run import resume_hour, run_hour, run_star_job
from starloom.session import build_session
from starloom.sources.schemas import SchemaConflict
from starloom.sources.warehouse import Warehouse

__all__ = [
    "SchemaConflict",
    "StarConfig",
    "Warehouse",
    "build_session",
    "load_config",
    "resume_hour",
    "run_hour",
    "run_star_job",
]
