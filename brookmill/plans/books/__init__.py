"""Jobs for the book change feed (current state and history) and the append-only catalog."""
