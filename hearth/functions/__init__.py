"""Column-level helpers: name normalisation and guarded arithmetic."""

from hearth.functions.arithmetic import (apply_rate, apply_rates, percent, rate_per_thousand,
                                         ratio, rounded_total)
from hearth.functions.names import (fold_label, fold_label_text, normalize_name,
                                    normalize_names, normalized_name)

__all__ = ["apply_rate", "apply_rates", "percent", "rate_per_thousand", "ratio", "rounded_total",
           "fold_label", "fold_label_text", "normalize_name", "normalize_names",
           "normalized_name"]
