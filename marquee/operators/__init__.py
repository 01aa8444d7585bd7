"""Reusable DataFrame operators: weighted dimension joins, eager aggregation, top-k, skew-proof joins, graph and models."""
