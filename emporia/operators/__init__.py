"""Business rules of the shop as DataFrame operators.

Each operator takes a :class:`emporia.sources.Shop` bundle (or DataFrames)
and returns a DataFrame with a fixed, explicitly typed set of columns.
"""
