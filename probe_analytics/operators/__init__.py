"""Batch DataFrame operators over probe logs."""
