"""Readers for the topic, the stores and the zone manifest."""
