"""Pattern-based personal-data recognizers run inside the JVM.

Each recognizer is a Java regular expression.  A text is read once from left to right; a finding
begins where no earlier one reaches, and where several recognizers match the first one counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail address: local part of letters, digits and . _ % + -, then '@', then
# dot-joined labels of letters, digits and '-', ending in a dot and 2+ letters.
# The search starts only where such a local part can begin, so a long run of letters is read once.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL_PATTERN = (r"(?:(?<!" + _LOCAL + r")|\G)" + _LOCAL + r"++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")

# IPv4 address: four dot-joined groups of 1-3 digits, each at most 255, not
# preceded by a digit or dot, not followed by a digit or by a dot and a digit.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_PATTERN = r"(?<![0-9.])" + _OCTET + r"(?:\." + _OCTET + r"){3}(?![0-9]|\.[0-9])"

RECOGNIZERS = {"EMAIL": EMAIL_PATTERN, "IPV4": IPV4_PATTERN}

#: What every text with a finding contains.
HINT = r"@|[0-9]\.[0-9]"


def count_entities(text: Column) -> Column:
    """Number of findings in ``text`` (0 for null)."""
    found = F.regexp_extract_all(text, F.lit("|".join(RECOGNIZERS.values())), 0)
    return F.when(F.regexp_like(text, F.lit(HINT)), F.size(found)).otherwise(F.lit(0))


def find_entities(text: Column) -> Column:
    """Array of ``struct(start int, entity string, value string)``, one for each finding in order.

    Each match also takes in the gap before it; the lengths of gaps and findings add up to positions.
    """
    pattern = r"(?s)\G(.*?)(?:" + "|".join(f"({p})" for p in RECOGNIZERS.values()) + ")"
    part = lambda group: F.regexp_extract_all(text, F.lit(pattern), group)
    found = F.arrays_zip(part(1).alias("gap"), *[part(i).alias(entity) for i, entity in enumerate(RECOGNIZERS, 2)])

    def add(done: Column, match: Column) -> Column:
        entity = F.coalesce(*[F.when(match[e] != "", F.lit(e)) for e in RECOGNIZERS])
        value = F.concat(*[match[e] for e in RECOGNIZERS])
        start = done["next"] + F.length(match["gap"])
        one = F.struct(start.alias("start"), entity.alias("entity"), value.alias("value"))
        return F.struct((start + F.length(value)).alias("next"), F.concat(done["found"], F.array(one)).alias("found"))

    none = F.array().cast("array<struct<start:int,entity:string,value:string>>")
    start = F.struct(F.lit(1).alias("next"), none.alias("found"))
    return F.when(F.regexp_like(text, F.lit(HINT)), F.aggregate(found, start, add)["found"]).otherwise(none)
