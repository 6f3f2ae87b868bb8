"""Reading the hospital sources and mapping sheets, and the target table store."""

from omoplift.sources.mapping_csv import read_mapping_csv
from omoplift.sources.tables import Sources, conform, read_jdbc_source, read_sources
from omoplift.sources.warehouse import Warehouse

__all__ = ["Sources", "Warehouse", "conform", "read_jdbc_source", "read_mapping_csv", "read_sources"]
