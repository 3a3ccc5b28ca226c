"""Readers for hosted sheets, workbooks, mappings, the gazetteer and drive links."""
