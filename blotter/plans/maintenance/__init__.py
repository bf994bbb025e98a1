"""Maintenance of an existing warehouse: inserts, cascades, merges and change history."""
