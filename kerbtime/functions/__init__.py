"""Shared column expressions. All of them run in the JVM, with no Python UDFs."""
