"""Readers for ERP tables in files or a database, and writers for results."""
