"""Lineage columns, the audit log of table builds, and audit reports."""
