"""Relational helpers, data-quality checks, sketches, graph and model operators."""
