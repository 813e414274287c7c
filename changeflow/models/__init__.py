"""Predictive models for orders, buyers and change volume. Training is reproducible."""
