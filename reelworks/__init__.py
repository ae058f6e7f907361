"""PySpark analytics, ETL and data-quality jobs for a film-rental chain."""

from reelworks.operators.constraints import ConstraintViolation
from reelworks.session import build_session
from reelworks.sources.scratch import scratch_scope
from reelworks.sources.tables import Tables
from reelworks.sources.warehouse import Warehouse, publishing

__all__ = [
    "ConstraintViolation",
    "Tables",
    "Warehouse",
    "build_session",
    "publishing",
    "scratch_scope",
]
