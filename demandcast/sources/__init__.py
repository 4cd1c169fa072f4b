"""Warehouse readers, and writers for reports, backlogs and tables."""
