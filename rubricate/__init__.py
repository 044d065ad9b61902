"""Peer-assessment reports, checks and analytics on Apache Spark."""

from rubricate.session import build_session
from rubricate.sources.tables import Tables

__all__ = ["Tables", "build_session"]
