"""Reusable DataFrame operators.  Series operators take ``keys`` (the series
id columns) and ``order`` (the column giving series order)."""
