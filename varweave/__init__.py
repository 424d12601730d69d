"""varweave: genetic variant annotation as Spark DataFrame jobs.

Reads per-sample variant tables and VCF lines, normalises their keys, and
enriches them with gene panels, missense scores, clinical assertions,
population frequencies and splice scores, from one sample to a whole cohort.
"""

__version__ = "0.1.0"
