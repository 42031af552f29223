"""Streaming jobs backfilled from a data directory. Each query returns its job's final table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import YEAR_CLOSE
from tillbook.session import new_scratch_path
from tillbook.sources.folders import read_delivery, read_shop
from tillbook.streaming.customers import BuyingSpells, CustomerRfm
from tillbook.streaming.orders import OrderIngest, OrderUpsert
from tillbook.streaming.payments import HourlyPayments, PaymentMatching
