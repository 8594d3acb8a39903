"""Findings of personal data against a plain scan; addresses are made up for the test."""

import re
import time

from pyspark.sql import functions as F

from curata.functions.pii import count_entities, find_entities

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
IPV4 = re.compile(r"(?<![0-9.])([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})(?![0-9]|\.[0-9])")


def scan(text):
    out, at = [], 0
    while at < len(text):
        email, ip = EMAIL.match(text, at), IPV4.match(text, at)
        ip = ip if ip and all(int(g) <= 255 for g in ip.groups()) else None
        match = email or ip
        if match:
            out.append((at + 1, "EMAIL" if email else "IPV4", match.group()))
        at = match.end() if match else at + 1
    return out


def test_findings_match_a_plain_scan(spark):
    texts = ["10.0.0.1@example.com", "a@b.co 1.2.3.4, x.y@z-1.org.", "v1.2.3.4 1.2.3.4.5 256.1.1.1 1.2.3.04", "a@b.com.c@d.com", "@@a@b",
             "é a@b.cd\n8.8.8.8", "a@@b.com a@.com a@b..com x@y.c1.com", "", "no", "a@b.com@c.com", "3.5@", "1.1.1.1@2.2.2.2"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", find_entities(F.col("text")).alias("found"), count_entities(F.col("text")).alias("n")).collect()
    assert {r.text: [tuple(f) for f in r.found] for r in rows} == {t: scan(t) for t in texts}
    assert all(r.n == len(r.found) for r in rows)


def test_long_runs_of_letters_are_read_once(spark):
    text = F.concat(F.lit("a@b.com "), F.repeat(F.lit("a"), 1_000_000), F.lit(" @ "), F.repeat(F.lit("a@b.com "), 2_000))
    began = time.monotonic()
    row = spark.range(1).select(F.size(find_entities(text)).alias("found"), count_entities(text).alias("n")).first()
    assert row.found == row.n == 2_001 and time.monotonic() - began < 20
