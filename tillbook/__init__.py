"""Tillbook: load, validate and analyse an online shop's orders on Apache Spark."""

from tillbook.model import TABLES, Shop
from tillbook.session import build_session
from tillbook.sources.folders import read_delivery, read_shop
from tillbook.sources.store import Store

__all__ = ["TABLES", "Shop", "Store", "build_session", "read_delivery", "read_shop"]
