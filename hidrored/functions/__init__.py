"""Column expressions: zone-name keys, local time, display text and the risk rule."""

from hidrored.functions.display import money, plain_decimal, round_half_even
from hidrored.functions.risk import classify_risk, risk_rank
from hidrored.functions.text import normalize_text
from hidrored.functions.time import local_instant, local_instant_lit, local_timestamp

__all__ = [
    "classify_risk", "local_instant", "local_instant_lit", "local_timestamp", "money",
    "normalize_text", "plain_decimal", "risk_rank", "round_half_even",
]
