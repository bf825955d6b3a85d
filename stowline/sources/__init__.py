"""Readers: input tables, JSON-lines stores, dumps, lake tables, JDBC and
message topics."""
