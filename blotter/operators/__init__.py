"""Relational building blocks shared by the reports: counting, ranking,
size-checked joins, token explosion and graph components."""
