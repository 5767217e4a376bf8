"""Inputs and outputs: comment logs and raw dumps, text records, the published store."""
