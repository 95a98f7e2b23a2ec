"""Models and named jobs built from functions, sources and operators."""
