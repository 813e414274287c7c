"""Tests for the corpus operators. All texts, names, addresses and numbers are synthetic."""
