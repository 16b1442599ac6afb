"""Care advice from keyword rules over free text.

Rules match case-sensitive substrings, not words, and every rule that holds
fires, in the order below. When none fires the fallback is the only advice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# (keywords that must all occur, any-of alternatives, advice), in firing order.
CARE_RULES = (
    (("nutrient", "deficiency"), (), "Consider adjusting nutrient levels"),
    (("water",), ("over", "under"), "Review watering schedule"),
    (("light", "stress"), (), "Adjust lighting conditions"),
    (("pH",), (), "Check and adjust soil/water pH levels"),
    (("harvest", "ready"), (), "Consider harvest timing evaluation"),
)
FALLBACK_ADVICE = "Review cultivation data and environmental conditions"


def advice_from(occurs: Callable[[str], Column]) -> Column:
    """Array of advice given ``occurs(keyword)``, a boolean column per keyword; the fallback when none fires."""
    fired = []
    for all_of, any_of, advice in CARE_RULES:
        cond = F.lit(True)
        for word in all_of:
            cond = cond & occurs(word)
        if any_of:
            alt = F.lit(False)
            for word in any_of:
                alt = alt | occurs(word)
            cond = cond & alt
        fired.append(F.when(cond, F.lit(advice)))
    arr = F.array_compact(F.array(*fired))
    return F.when(F.size(arr) > 0, arr).otherwise(F.array(F.lit(FALLBACK_ADVICE)))


def keywords() -> list[str]:
    """Every keyword the rules test, each once, in rule order."""
    seen: list[str] = []
    for all_of, any_of, _ in CARE_RULES:
        for word in (*all_of, *any_of):
            if word not in seen:
                seen.append(word)
    return seen


def care_advice(text: Column | str) -> Column:
    """Array of advice strings for a text; null text is treated as empty."""
    t = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return advice_from(lambda word: t.contains(word))
