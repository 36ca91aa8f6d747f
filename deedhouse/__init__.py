"""A property-sales warehouse on Spark: extraction, loading, enrichment, audits and market analysis."""

from deedhouse.session import build_session
from deedhouse.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
