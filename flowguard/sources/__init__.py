"""Readers for flow files, saved-model catalogs and scorer logs."""
