"""Typed readers for the ledger tables and the sinks that write results."""
