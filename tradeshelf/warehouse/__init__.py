"""The supplier and product tables: merges, audit log, constraints and summary views."""
