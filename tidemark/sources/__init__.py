"""Readers for landed inputs and writers for the tables the jobs produce."""
