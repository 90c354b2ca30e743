"""Parquet sources with declared schemas, and the ranking CSV sink."""

from shelfrank.sources.schemas import SOURCES, SourceSpec
from shelfrank.sources.readers import MissingInputError, Sources

__all__ = ["SOURCES", "SourceSpec", "Sources", "MissingInputError"]
