"""Batch and streaming Spark jobs for fundraising, skills, agency, bike-share and nonprofit data."""

from almoner.session import build_session
from almoner.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
