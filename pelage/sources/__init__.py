"""Readers with declared schemas for the classifier's tables and folders."""

from pelage.sources.tables import read_table, stream_table, TABLE_SCHEMAS
