"""Reading the chain's source tables with declared schemas."""

from mintflow.sources.schemas import SOURCE_SCHEMAS
from mintflow.sources.tables import Sources, SchemaMismatch, conform, load_sources

__all__ = ["SOURCE_SCHEMAS", "Sources", "SchemaMismatch", "conform", "load_sources"]
