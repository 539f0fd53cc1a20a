"""Readers and writers for logs, tables and the text files that the ad server loads."""
