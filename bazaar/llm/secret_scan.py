"""Secrets in documents: known forms, and strings that pass a battery of randomness tests."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind, pattern, the group whose length counts, and the least length
KNOWN_FORMS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# a whole run of plain or of URL-safe base64 characters with its padding; "=" ends a name before its value
CANDIDATE = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{20,}+(?![_-])=*|(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+=*"
LEAST_CANDIDATE = 20
# what issuers put before the random part of their keys
KEY_PREFIX = (
    r"(?<![A-Za-z0-9])(?:gh[oprsu]_|github_pat_|glpat-|sk-(?:proj-|ant-[a-z0-9]+-)?|[prs]k_(?:live|test)_|whsec_"
    r"|xox[a-z]-(?:[0-9]+-)*|npm_|pypi-|hf_|dop_v1_|shp[a-z]+_)(?=[A-Za-z0-9_-]{17})"
)
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = "0123456789"
# a string's encoding is the first whose alphabet holds it and whose second pattern it matches
ENCODINGS = [
    ("hex", DIGITS + "abcdef", r"^[0-9a-f]+$", r"[a-f]"),
    ("upper hex", DIGITS + "ABCDEF", r"^[0-9A-F]+$", r"[0-9].*[A-F]|[A-F].*[0-9]"),
    ("base32", LETTERS + "234567", r"^[A-Z2-7]+=*$", r"[2-7]"),
    ("alphanumeric", DIGITS + LETTERS, r"^[A-Z0-9]+$", r"[0-9].*[A-Z]|[A-Z].*[0-9]"),
    ("lower alphanumeric", DIGITS + LETTERS.lower(), r"^[a-z0-9]+$", r"[0-9].*[a-z]|[a-z].*[0-9]"),
    ("base64", LETTERS + LETTERS.lower() + DIGITS + "+/", r"^[A-Za-z0-9+/]+=*$", r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"),
    ("URL-safe base64", LETTERS + LETTERS.lower() + DIGITS + "-_", r"^[A-Za-z0-9_-]+=*$", r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"),
]
# runs of one kind of character: capitals, small letters, digits, other signs
KINDS = r"[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+"
# words, abbreviations, short numbers and the signs between them, as in AccountServiceV2 or My-Report-2020
MADE_OF_WORDS = r"^(?:[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])|[A-Z](?=[0-9])|[0-9]{1,4}(?![0-9])|[+/_-])+$"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def find_spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Places of the leftmost non-overlapping matches whose ``group`` is long enough, as an array
    of (start, end), counted in characters.

    The text is cut at the matches; the lengths of the parts and the matches add up to the places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(matches, measured, lambda m, g: F.struct(F.length(m).alias("all"), F.length(g).alias("part")))
    none = F.lit(None).cast("array<struct<start:int,end:int,part:int>>")
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("i"), F.array().cast("array<struct<start:int,end:int,part:int>>").alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(F.get(gaps, state["i"]))
        end = begin + step["all"]
        span = F.struct(begin.alias("start"), end.alias("end"), step["part"].alias("part"))
        return F.struct(end.alias("at"), (state["i"] + 1).alias("i"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.when(text.rlike(pattern), F.aggregate(steps, start, add, lambda state: state["spans"])).otherwise(none)
    return F.filter(F.coalesce(found, F.array().cast("array<struct<start:int,end:int,part:int>>")), lambda s: s["part"] >= least)


def _bind(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)``, with ``value`` computed once however often it's used."""
    return F.get(F.transform(F.array(value), make), F.lit(0))


def normal_tail(z: Column) -> Column:
    """Two-sided tail of the normal distribution, by a closed approximation within a few percent."""
    return F.least(F.lit(1.0), F.exp(-0.717 * F.abs(z) - 0.416 * z * z))


def _uneven_use(body: Column, n: Column, alphabet: str) -> Column:
    """Chi-squared test against even use of the alphabet, as a normal deviate."""
    m = len(alphabet)
    squares = F.aggregate(
        F.array(*(F.lit(c) for c in alphabet)), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0))
    )
    return F.greatest((m / n * squares - n - (m - 1)) / F.sqrt(2 * (m - 1) * (n - 1) / n), F.lit(0.0))


def _few_runs(body: Column, n: Column, alphabet: str) -> Column:
    """Runs test: how far the number of runs of one kind of character is below that of a random string. More runs
    than that don't speak for a name or a word."""
    shares = [sum(map(len, re.findall(kind, alphabet))) / len(alphabet) for kind in KINDS.split("|")]
    two, three = (sum(share**k for share in shares) for k in (2, 3))
    changes = F.regexp_count(body, F.lit(KINDS)) - 1
    spread = F.sqrt((n - 1) * two * (1 - two) + 2 * (n - 2) * (three - two * two))
    return F.least((changes - (n - 1) * (1 - two)) / spread, F.lit(0.0))


def _serial_correlation(body: Column, n: Column, alphabet: str) -> Column:
    """How far neighbouring characters' places in the alphabet go together."""
    m = len(alphabet)
    places = F.transform(F.filter(F.split(body, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c) - (m + 1) / 2)

    def products(places: Column) -> Column:
        return F.zip_with(F.slice(places, 2, F.size(places) - 1), F.slice(places, 1, F.size(places) - 1), lambda a, b: a * b)

    return F.aggregate(_bind(places, products), F.lit(0.0), lambda a, b: a + b) / ((m * m - 1) / 12 * F.sqrt(n - 1))


def looks_random(token: Column) -> Column:
    """Whether a string may have been drawn at random from the alphabet of its encoding.

    Three tests speak against it: uneven use of the alphabet, too few runs of one kind of
    character, and neighbours that go together. The Benjamini-Hochberg rule joins them, so that together they
    wrongly rule out at most about 1 / length of truly random strings. Longer strings differ more clearly, so
    they can do with a smaller share. The verdict depends on the string alone.

    Strings made of words aren't random, nor are those of one kind of character only, such as a number.
    """

    def tested(alphabet: str) -> Callable[[Column], Column]:
        def passes(body: Column) -> Column:
            n = F.length(body).cast("double")
            deviates = F.array(*(test(body, n, alphabet) for test in (_uneven_use, _few_runs, _serial_correlation)))
            ranked = F.transform(F.sort_array(F.transform(deviates, normal_tail)), lambda p, i: p * 3 / (i + 1))
            return F.array_min(ranked) > 1 / n

        return passes

    verdict = F.lit(False)
    for _, alphabet, whole, some in reversed(ENCODINGS):
        random = _bind(F.rtrim(token, F.lit("=")), tested(alphabet))
        if len(alphabet) == 64:
            random = ~token.rlike(MADE_OF_WORDS) & random
        verdict = F.when(token.rlike(whole) & token.rlike(some), random).otherwise(verdict)
    return verdict


def _labelled(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind")))


def _candidates(text: Column) -> Column:
    """Strings to test, as an array of (start, end, token). One with a known key prefix is cut before
    the prefix, which belongs to the key's place but not to the token."""

    def cut(span: Column) -> Column:
        whole = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        before = F.regexp_extract(whole, f"^(.*?){KEY_PREFIX}", 1)
        middle = span["start"] + F.length(before)
        key = F.regexp_replace(whole, f"^.*?{KEY_PREFIX}", "")
        return F.array(
            F.struct(span["start"].alias("start"), middle.alias("end"), before.alias("token")),
            F.struct(middle.alias("start"), span["end"].alias("end"), key.alias("token")),
        )

    return F.filter(F.flatten(F.transform(find_spans(text, CANDIDATE), cut)), lambda c: c["end"] - c["start"] >= LEAST_CANDIDATE)


def secret_places(text: Column) -> Column:
    """All secrets of a text that isn't null, as ``scan_secrets`` lists them."""
    forms = [
        _labelled(find_spans(text, pattern, group, least), rank, kind)
        for rank, (kind, pattern, group, least) in enumerate(KNOWN_FORMS)
    ]

    def with_random(known: Column) -> Column:
        def added(c: Column) -> Column:
            return ~F.exists(known, lambda k: (k["start"] < c["end"]) & (k["end"] > c["start"])) & looks_random(c["token"])

        return F.sort_array(F.concat(known, _labelled(F.filter(_candidates(text), added), len(KNOWN_FORMS), "random")))

    return _bind(F.concat(*forms), with_random).cast(SPAN)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its id and ``spans``, an array of (start, rank, end, kind), ordered by start and then by the kind's rank.

    Known forms are passwords and keys that are assigned by name, cloud access keys, and long
    hexadecimal strings. Other strings of 20 or more characters are added with the kind
    "random" when the randomness tests let them pass and no known form overlaps them.

    Places count characters, the end exclusive. Null text is empty and has no spans. Each row is judged by its
    own text, whatever its id and the other rows are. An empty table gives an empty result.
    """
    return docs.select(id_col, secret_places(F.coalesce(F.col(text_col), F.lit(""))).alias("spans"))


def without_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; overlapping spans are masked once.
    A column n_chars, if there is one, is brought up to date where something was masked. Null text stays null."""
    rows = docs.select(F.struct("*").alias("row"), secret_places(F.coalesce(F.col(text_col), F.lit(""))).alias("spans"))
    text = F.col("row")[text_col]
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(before, F.lit(mask))))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.otherwise(state["parts"]).alias("parts"))

    def rest(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    found = F.size("spans") > 0
    rows = rows.select("row", found.alias("found"), F.when(found, F.aggregate("spans", start, cut, rest)).otherwise(text).alias("masked"))
    new = {"n_chars": F.when(F.col("found"), F.length("masked")).otherwise(F.col("row")["n_chars"])} if "n_chars" in docs.columns else {}
    new[text_col] = F.col("masked")
    return rows.select(*(new.get(name, F.col("row")[name]).alias(name) for name in docs.columns))
