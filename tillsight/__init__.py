"""Retail analytics on Spark: turns raw invoice lines into insights and ranked recommendations."""

from tillsight.session import build_session
from tillsight.settings import Settings

__all__ = ["Settings", "build_session"]
