"""Operators that take and return DataFrames without publishing any output."""
