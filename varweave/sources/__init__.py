"""Readers: variant tables, VCF lines and annotation resources."""
