"""Schema, normalization and audits for the legacy contact system's JSON export."""
