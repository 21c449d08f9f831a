"""Reusable DataFrame operators: counting and ranking, dedupe, graphs, sessions, merges and sketches."""
