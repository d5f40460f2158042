"""Readers and writers: raw business lines, CSV, JSON Lines, JSON array documents, keyed
JSON objects, saved API responses, JDBC tables and the declared table schemas."""
