"""Domain-independent DataFrame operators: joins, merges, numbering and graphs."""
