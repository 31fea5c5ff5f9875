"""Reading and writing tables."""

from lodestar.sources.tables import SCHEMAS, read_table
