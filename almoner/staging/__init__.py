"""Staging: loading rule sheets, enforcing constraints, cleansing and sizing the data."""
