"""Byte-level byte-pair encoding (BPE) using a supplied table of merge ranks."""
