"""Ingestion of JSON Lines archives into typed raw tables, with an audit trail of all rejected data."""
