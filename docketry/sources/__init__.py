"""Readers that parse API responses, bulk files and landed lines into JSON records."""
