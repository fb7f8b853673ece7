"""Staging models, marts and data tests built from raw users, events and orders."""
