"""Offline stub classifier for dry runs of the labelling jobs without a model."""

from __future__ import annotations

from fitgrade.classifiers.protocol import parse_prompt_pairs, format_reply
from fitgrade.profiles import ABSENT, LOW_CONFIDENCE, OPTIONAL, STANDARD

_LEVEL_BY_INITIAL = {"s": STANDARD, "n": ABSENT}


def guess_by_initial(request: str) -> str:
    """Classify texts by first letter: "s" as standard, "n" as absent and anything else as optional.

    Every answer has low confidence.
    """
    initials = (text.strip().lower()[:1] for _, text in parse_prompt_pairs(request))
    return format_reply(
        (_LEVEL_BY_INITIAL.get(initial, OPTIONAL), LOW_CONFIDENCE)
        for initial in initials
    )
