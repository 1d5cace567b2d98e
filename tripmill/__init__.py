"""Load, validate and analyse taxi trip records with Apache Spark."""

from tripmill.periods import Month
from tripmill.schema import GREEN, YELLOW, Service
from tripmill.session import build_session
from tripmill.sinks.catalog import Catalog

__all__ = ["GREEN", "YELLOW", "Catalog", "Month", "Service", "build_session"]
