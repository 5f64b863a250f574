"""Column-level building blocks: pure ``Column -> Column`` expressions.

They compose into one ``select`` so that every rule of a row sees the raw inputs, and they
stay inside Spark's whole-stage code generation (no Python UDFs).
"""

from strata.functions.keys import fold_key, has_edge_spaces
from strata.functions.codes import decode_code, unify_synonyms, standardize_value
from strata.functions.dates import int_to_date, month_start
from strata.functions.measures import repaired_amount, repaired_price

__all__ = [
    "fold_key", "has_edge_spaces", "decode_code", "unify_synonyms", "standardize_value",
    "int_to_date", "month_start", "repaired_amount", "repaired_price",
]
