"""Column-level helpers shared by feeds and marts (all JVM-side expressions)."""

from paddock.functions.scalars import (
    StructRef,
    date_parts,
    flag_when,
    full_name,
    lap_time_ms,
    lenient_int,
    position_score,
    race_key,
    round_half_up_ratio,
    strict_date,
    trim_space,
)

__all__ = [
    "StructRef",
    "date_parts",
    "flag_when",
    "full_name",
    "lap_time_ms",
    "lenient_int",
    "position_score",
    "race_key",
    "round_half_up_ratio",
    "strict_date",
    "trim_space",
]
