"""URL filter: host rules first, then a weighted vocabulary found by an Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusledger.operators.keys import unused_prefix
from campusledger.session import ship_package

#: One of these rejects a url.
STRICT_TERMS = (
    "adult", "casino", "cialis", "escort", "hentai", "jackpot", "malware", "nsfw", "nude", "phishing",
    "pills", "poker", "porn", "porno", "sex", "slots", "spam", "torrent", "viagra", "warez", "webcam", "xxx",
)
#: Two different ones reject a url.
SOFT_TERMS = (
    "ads", "bet", "bets", "betting", "bonus", "cheap", "click", "coupon", "crack", "dating", "deal", "deals",
    "discount", "farm", "free", "hot", "keygen", "loan", "loans", "lottery", "pharmacy", "popup", "promo", "replica",
    "sale", "serial", "track", "tracker", "win", "winner",
)


class HostRule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: Rules that hold before the vocabulary does.
HOST_RULES = (
    HostRule("allow", "org", "/"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
)


def url_host(url: Column | str) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; without ``://`` empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; without ``://`` empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def read_terms(terms: DataFrame, most: int = 1_000_000) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Strict and soft terms from a table with the columns ``term`` and ``strict`` (boolean, null as false).

    Null and empty terms are left out. They are sent to every executor, so more than ``most`` are an error.
    """
    rows = terms.where("term != ''").groupBy(F.lower("term").alias("term")).agg(F.max(F.coalesce("strict", F.lit(False))).alias("strict"))
    found = rows.limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"the vocabulary has over {most:,} terms")
    return tuple(r.term for r in found if r.strict), tuple(r.term for r in found if not r.strict)


@lru_cache(maxsize=4)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    """Finds all terms in one pass over a text; None if there are none."""
    import ahocorasick

    if not strict and not soft:
        return None
    terms = ahocorasick.Automaton()
    for is_strict, some in ((False, soft), (True, strict)):  # a term of both kinds is strict
        for term in some:
            terms.add_word(term, (term, is_strict))
    terms.make_automaton()
    return terms


def rejected(text: str, terms, soft_limit: int) -> bool:
    """Whether a text holds a strict term or ``soft_limit`` different soft ones, each with no letter or digit beside it."""
    text, found = text.lower(), set()
    for last, (term, is_strict) in terms.iter(text) if terms else ():
        first = last - len(term) + 1
        if (first and text[first - 1].isalnum()) or text[last + 1 : last + 2].isalnum():
            continue
        if is_strict:
            return True
        found.add(term)
    return len(found) >= soft_limit


def judge_urls(
    pages: DataFrame,
    url_column: str = "url",
    rules: Sequence[HostRule] = HOST_RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    Of the rules that fit, the one with the longest host and path decides; ``rule``
    names it. Where none fits, the vocabulary judges host and path, and ``rule``
    is null. Null and malformed urls have nothing to find and are allowed.
    Columns of these names in ``pages`` are replaced. A vocabulary of your own
    comes from :func:`read_terms`.
    """
    ship_package(pages.sparkSession)
    strict, soft = tuple(t.lower() for t in strict), tuple(t.lower() for t in soft)
    url = F.col(url_column)
    # the url column itself may have one of the new names
    own = unused_prefix(pages)
    found = {f"{own}host": url_host(url), f"{own}path": url_path(url)}
    judged = pages.withColumns(found).drop("host", "path", "rule", "verdict")
    host, path = map(F.col, found)
    rule = decided = None
    for r in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        name, verdict = F.lit(r.host + r.path), F.lit(r.verdict)
        rule = F.when(fits, name) if rule is None else rule.when(fits, name)
        decided = F.when(fits, verdict) if decided is None else decided.when(fits, verdict)

    @F.pandas_udf("string")
    def vocabulary(texts: pd.Series) -> pd.Series:
        terms = automaton(strict, soft)
        return texts.map(lambda text: "block" if rejected(text, terms, soft_limit) else "allow")

    return judged.withColumns(
        {
            "rule": F.lit(None).cast("string") if rule is None else rule,
            "verdict": F.coalesce(F.lit(None) if decided is None else decided, vocabulary(F.concat(host, path))),
        }
    ).withColumnsRenamed(dict(zip(found, ("host", "path"))))
