"""Readers that load folders, databases, gateways and landed files as typed tables."""
