"""Readers, schema-drift loading, table lifecycle and storage layouts."""
