"""Readers for landed tables, files, databases and the paged transactions API."""
