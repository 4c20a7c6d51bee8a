"""Readers for raw tables, ancestry and definition files, and writers for every output."""

from phenoforge.sources.raw import RawTables, read_raw_table

__all__ = ["RawTables", "read_raw_table"]
