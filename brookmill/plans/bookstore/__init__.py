"""The end-to-end bookstore pipeline, from landing files to gold outputs, and its typed base tables."""
