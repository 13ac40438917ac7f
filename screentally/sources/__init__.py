"""Readers and writers for source tables, the catalog, JDBC databases and daily folders."""
