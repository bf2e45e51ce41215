"""Inventory management and sales analytics on Apache Spark."""

from lotkeeper.rules import Mode
from lotkeeper.session import build_session
from lotkeeper.sources.warehouse import Warehouse

__all__ = ["Mode", "Warehouse", "build_session"]
