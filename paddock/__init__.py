"""paddock: a PySpark engine for a motor-racing results archive.

Raw API pages and legacy timing files become typed, deduplicated processed
tables, kept current by keyed upserts, and feed presentation marts (race
results, scored finishes, season standings and all-time rankings).

Every public function takes and returns DataFrames; storage lives behind
:class:`paddock.warehouse.Warehouse`.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
