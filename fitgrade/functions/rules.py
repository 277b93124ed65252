"""Keyword rules that grade unambiguous equipment texts without a classifier call."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitgrade.functions.text import WHITE_SPACE_CLASS, fold, map_lookup, strip

# A bracketed qualifier, such as "(57%)". The opening and closing bracket types do not have to match.
_QUALIFIER_PATTERN = r"[(\[][^()\[\]]*+[)\]]"


def rule_token(text: Column) -> Column:
    """Normalize text for rule matching: trim, lowercase and remove one trailing qualifier."""
    return strip(F.regexp_replace(fold(text), rf"{_QUALIFIER_PATTERN}\z", ""))


def rule_level(text: Column, level_by_keyword: Mapping[str, int]) -> Column:
    """Return the level for the text's :func:`rule_token` in ``level_by_keyword``, or null if there is no match.

    This runs on every equipment row, so it avoids computing the token. Most values are a bare keyword and need
    only one map lookup. The rest fall back to a single anchored regex that fails fast on the first mismatch.
    """
    for token in level_by_keyword:
        if (
            not token
            or token != token.strip().lower()
            or re.search(rf"{_QUALIFIER_PATTERN}$", token)
        ):
            raise ValueError(
                f"A keyword is lower-case text without padding or a qualifier, not {token!r}."
            )
    lower_text = F.lower(text)
    padding = f"{WHITE_SPACE_CLASS}*+"
    keyword_pattern = "|".join(map(re.escape, level_by_keyword))
    keyword = F.regexp_extract(
        lower_text,
        rf"\A{padding}({keyword_pattern}){padding}(?:{_QUALIFIER_PATTERN}{padding})?\z",
        1,
    )
    return F.coalesce(
        map_lookup(lower_text, level_by_keyword), map_lookup(keyword, level_by_keyword)
    )
