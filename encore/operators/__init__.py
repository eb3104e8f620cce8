"""Operators: constraints, generated keys, song matching, sessions and sketches."""
