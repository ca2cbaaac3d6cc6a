"""String column expressions: name keys, title keys, white space and codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squish(c: Column) -> Column:
    """Collapse every run of white space (Unicode-aware) to one space and trim."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def person_key(c: Column) -> Column:
    """Lower-case and delete every character outside a-z (accents and digits go too)."""
    return F.regexp_replace(F.lower(c), "[^a-z]", "")


def title_key(c: Column) -> Column:
    """Lower-case, turn each run of characters outside a-z0-9 into one space, trim."""
    return F.trim(F.regexp_replace(F.lower(c), "[^a-z0-9]+", " "))


def pad_code(c: Column, width: int = 5) -> Column:
    """Trim and left-pad with zeros to ``width``; longer codes are never cut."""
    t = F.trim(c)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def strip_url_prefix(c: Column) -> Column:
    """The part of a URL-like id after its last '/'."""
    return F.regexp_extract(c, r"([^/]*)$", 1)


def first_matching_rule(text: Column, rules: Sequence[tuple[str, Sequence[str]]],
                        default: str) -> Column:
    """Label of the first rule with a keyword occurring as a plain substring."""
    expr = None
    for label, keywords in rules:
        cond = None
        for kw in keywords:
            hit = F.instr(text, kw) > 0
            cond = hit if cond is None else (cond | hit)
        if cond is None:
            continue
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def whole_word_pattern(terms: Sequence[str]) -> str:
    """Case-insensitive regular expression matching any term as a whole word."""
    import re

    alternation = "|".join(re.escape(t) for t in terms)
    return rf"(?i)\b(?:{alternation})\b"
