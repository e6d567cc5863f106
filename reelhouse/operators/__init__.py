"""Reusable DataFrame operators: top rows per group, pivot counts, multiset
comparison and graph iterations."""
