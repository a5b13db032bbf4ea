"""Reusable table operators: relational building blocks, graph operators,
iterative graph algorithms, sessionisation and joins that split hot keys."""
