"""Column expressions shared by the operators."""

from wafscope.functions.config import (MODE_LABELS, mode_label, normalise_key,
                                       strict_flag)
from wafscope.functions.timestamps import (epoch_micros, iso_instant,
                                           iso_instant_strict, local_wall_clock,
                                           period_instant, period_local_date,
                                           strict_int, utc_wall_clock)

# The four severity levels the counters and the timeline know, lowest first.
SEVERITY_LEVELS = ("info", "low", "medium", "high")

__all__ = [
    "MODE_LABELS", "SEVERITY_LEVELS", "epoch_micros", "iso_instant",
    "iso_instant_strict", "local_wall_clock", "mode_label", "normalise_key",
    "period_instant", "period_local_date", "strict_flag", "strict_int",
    "utc_wall_clock",
]
