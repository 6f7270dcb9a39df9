"""Readers that turn landed tables and documents into typed DataFrames."""
