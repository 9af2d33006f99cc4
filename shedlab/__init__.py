"""shedlab: lab-order processing for a reptile genetic-testing shop, as Spark jobs.

The package prices multi-specimen test orders from a tiered catalogue, normalises
three generations of order payload into specimen and test tables, produces
worklists, wide sheets, labels and reports, merges lab results and corrections
in batch or as a stream, and migrates orders incrementally between stores with
stable ID remapping.  Every operator takes and returns DataFrames.
"""

__version__ = "0.1.0"
