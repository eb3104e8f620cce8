"""Sources: input tables, raw JSON loads and storage listings."""
