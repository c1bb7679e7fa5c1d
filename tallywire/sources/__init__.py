"""Readers that load stored tables, landed files and topics into typed, cleaned DataFrames."""
