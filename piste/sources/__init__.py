"""Reading and writing the rental tables."""

from piste.sources.tables import Tables, load_tables, write_table

__all__ = ["Tables", "load_tables", "write_table"]
