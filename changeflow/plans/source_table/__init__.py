"""Inserts and updates on the orders table, with constraint validation."""
