"""Declared-schema readers and the writers of every job output."""

from loomkit.sources.tables import SCHEMAS, read_table
