"""Keep a star-schema warehouse in sync with changing source tables, on Spark."""

from starkeep.operators.calendar import Calendar
from starkeep.operators.dimension import Dimension
from starkeep.operators.merge import Fact
from starkeep.operators.scd import Policy
from starkeep.plans.load import resume_load, run_load
from starkeep.plans.model import Load
from starkeep.plans.warehouse import Warehouse
from starkeep.session import build_session
from starkeep.sources.source import Source

__all__ = [
    "Calendar",
    "Dimension",
    "Fact",
    "Load",
    "Policy",
    "Source",
    "Warehouse",
    "build_session",
    "resume_load",
    "run_load",
]
