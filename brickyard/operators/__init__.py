"""Reusable DataFrame operators: relational helpers, ordered scans, dimensional modelling and checks."""
