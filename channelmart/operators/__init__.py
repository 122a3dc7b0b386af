"""Warehouse transformations, written as functions that take and return DataFrames."""
