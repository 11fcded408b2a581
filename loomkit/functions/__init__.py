"""Scalar column functions, all built-in Spark expressions (no Python UDFs)."""

from loomkit.functions.scalar import *
