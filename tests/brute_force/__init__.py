"""Brute-force reference implementations of the queries in plain Python.

These share no logic with the library and deliberately favor simplicity over speed.
"""
