"""Ingestion, data quality, device monitoring and reporting for heart-rate readings, on Spark."""

from vitalstream.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
__version__ = "0.1.0"
