"""Relational building blocks: predicates, cohorts, headers, records, documents."""
