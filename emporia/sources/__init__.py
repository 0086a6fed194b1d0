"""Reading shop tables with declared schemas and publishing snapshots."""

from emporia.sources.tables import SCHEMAS, Shop, load_table

__all__ = ["SCHEMAS", "Shop", "load_table"]
