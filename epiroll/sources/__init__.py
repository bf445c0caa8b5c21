"""Readers of landed feeds and the keyed table store."""
