"""Scalar column expressions: functions that take and return Columns."""
