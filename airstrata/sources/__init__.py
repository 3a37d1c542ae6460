"""Readers that turn export files and stored tables into typed, validated rows."""
