"""DataFrame-to-DataFrame operators: rows, keyed, text, actions, user functions, sketches,
graph algorithms, upserts and validation."""
