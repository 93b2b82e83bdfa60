"""Warehouse jobs composed from the operators: silver, history, gold, checks, ingestion."""
