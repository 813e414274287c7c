"""Ingestion of topic records into a lake."""
