"""Readers for input tables and files, and storage for intermediate and final results."""
