"""The six personal-data detectors as Spark column expressions.

The patterns are Java regular expressions, evaluated by Spark's built-in regex
functions (so `\\d`, `\\w` and `\\s` are ASCII classes). They are unanchored and have no
word boundaries; the quirks this causes are part of the contract of the detectors:
any seven consecutive digits read as a phone number, `999.1.1.1` holds the address
`99.1.1.1`, e-mail local parts have no dots, and `9 January 2012` yields `9 Jan`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detector patterns, verbatim. These exact strings decide which columns get flagged,
# so they must not be reformatted. Kinds: time, ip, phone, link, date, email.
TIME_PATTERN = r"(?i)((0?[0-9]|1[0-2]):[0-5][0-9]\s*(am|pm)|([01]?[0-9]|2[0-3]):[0-5][0-9])"
IP_PATTERN = r"((25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)\.){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)"
PHONE_PATTERN = r"\d?[^\s\w]*(?:\(?\d{3}\)?\W*)?\d{3}\W*\d{4}"
LINK_PATTERN = (
    r"""((?:https?:\/\/|www\d{0,3}[.]|[a-z0-9.\-]+[.][a-z]{2,4}\/)"""
    r"""(?:[^\s()<>]+|\((?:[^\s()<>]+|(?:\([^\s()<>]+\)))*\))+"""
    r"""(?:\((?:[^\s()<>]+|(?:\([^\s()<>]+\)))*\)|[^\s`!()\[\]{};:\'".,<>?\xab\xbb\u201c\u201d\u2018\u2019]))"""
)
# The date pattern: (day [of] month | month day), optional comma, optional 4-digit year;
# or numeric d-m-y with - or /. Month and day parts are case-insensitive.
_MONTH = (r"(?i)((?:jan\.?|january|feb\.?|february|mar\.?|march|apr\.?|april|may|"
          r"jun\.?|june|jul\.?|july|aug\.?|august|sep\.?|september|oct\.?|october|"
          r"nov\.?|november|dec\.?|december))")
_DAY = r"(?i)([0-3]?\d(?:st|nd|rd|th)?)"
DATE_PATTERN = (r"(?:" + _DAY + r"\s+(?:of\s+)?" + _MONTH + r"|" + _MONTH + r"\s+" + _DAY + r")"
                r"(?:\,)?\s*(?:\d{4})?|[0-3]?\d[-/][0-3]?\d[-/]\d{2,4}")
EMAIL_PATTERN = r"[a-z0-9!#$%&'*+/=?^_`{|}~-]+@([a-z0-9]+\.)+([a-z0-9]+)"

# Kinds in the order the policy tables list their rates.
# Search forms. Java tries every start position, so a pattern that opens with a
# repeated class costs O(L^2) on a run of L such characters (a 30,000-character
# "xxxx..." junk token makes the e-mail pattern alone take half a minute). Each form
# below adds one zero-width condition that only skips start positions where the
# leftmost match cannot begin, so the matches found are exactly those of the
# pattern above:
# - e-mail: a match starting inside a run of local-part characters would also match
#   one character earlier, so only run starts (or the search start, \G) can begin it; the
#   host takes all the labels it finds and never gives one back, as nothing follows it;
# - link: the same holds for the bare-host prefix [a-z0-9.\-]+ ... /;
# - phone: a match starting inside a run of [^\s\w] without a leading digit would also
#   match one character earlier.
_EMAIL_LOCAL = r"[a-z0-9!#$%&'*+/=?^_`{|}~-]"
EMAIL_SEARCH = r"(?:\G|(?<!" + _EMAIL_LOCAL + r"))" + _EMAIL_LOCAL + r"+@[a-z0-9]++(?:\.[a-z0-9]++)++"
# What follows a link's prefix is a run of units: characters, or groups in parentheses. The
# verbatim pattern finds the last unit that may end a link by giving back what it took, which
# takes exponential time and unbounded stack on hostile text. This form, changed for cost
# only, steps from one possible last unit to the next and never goes back.
_LINK_GROUP = r"\((?:[^\s()<>]++|\([^\s()<>]++\))*+\)"
_LINK_MARK = r"""[`!\[\]{};:'".,?\xab\xbb\u201c\u201d\u2018\u2019]"""
_LINK_LAST = r"""(?:[^\s`!()\[\]{};:'".,<>?\xab\xbb\u201c\u201d\u2018\u2019]|""" + _LINK_GROUP + ")"
LINK_SEARCH = (r"(?:https?://|www\d{0,3}[.]|(?:\G|(?<![a-z0-9.\-]))[a-z0-9.\-]+[.][a-z]{2,4}/)"
               + f"(?:{_LINK_MARK}++|{_LINK_LAST}{_LINK_MARK}*+){_LINK_LAST}(?:{_LINK_MARK}*+{_LINK_LAST})*+")
PHONE_SEARCH = r"(?:\G|(?<![^\s\w])|(?=\d))" + PHONE_PATTERN

RATE_KINDS = ("ip", "time", "phone", "link", "date", "email")
# Kinds in the order the match lists are reported.
LIST_KINDS = ("time", "ip", "phone", "link", "date", "email")

PATTERNS = {
    "time": TIME_PATTERN,
    "ip": IP_PATTERN,
    "phone": PHONE_PATTERN,
    "link": LINK_PATTERN,
    "date": DATE_PATTERN,
    "email": EMAIL_PATTERN,
}

# What Spark evaluates: the same matches, without quadratic start positions.
SEARCH_PATTERNS = {**PATTERNS, "phone": PHONE_SEARCH, "link": LINK_SEARCH, "email": EMAIL_SEARCH}

# A cheap necessary condition per kind. Skipping the regex on rows that cannot match
# saves most of the work on long free text; it never changes a result.
_GUARDS = {
    "time": lambda c: c.contains(":"),
    "ip": lambda c: c.contains("."),
    "phone": None,
    "link": lambda c: c.contains("/") | c.contains("www"),
    "date": None,
    "email": lambda c: c.contains("@"),
}


# Whether there is a match at all takes less than finding it: what a pattern may leave out at its
# ends is left out here, so a text has a match of the one exactly if it has one of the other.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)"
PRESENCE_PATTERNS = {
    "time": r"[0-9]:[0-5][0-9]",
    "ip": rf"[0-9]\.{_OCTET}\.{_OCTET}\.[0-9]",
    "phone": r"\d{3}\W*+\d{4}",
    "link": LINK_SEARCH,
    "date": (r"(?i)\d(?:[-/][0-3]?\d[-/]\d\d|(?:st|nd|rd|th)?\s+(?:of\s+)?(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec))"
             r"|(?=[jfmasond])" + _MONTH + r"\s+\d"),
    "email": _EMAIL_LOCAL + r"@[a-z0-9]++\.[a-z0-9]",
}


def _text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def extract(col: Column | str, kind: str) -> Column:
    """All non-overlapping matches of one kind, left to right; `[]` for NULL or no match."""
    text = _text(col)
    found = F.regexp_extract_all(text, F.lit(SEARCH_PATTERNS[kind]), 0)
    guard = _GUARDS[kind]
    if guard is not None:
        found = F.when(guard(text), found)
    return F.coalesce(found, F.array().cast("array<string>"))


def extract_all(col: Column | str) -> Column:
    """A struct of six match lists (times, ips, phones, links, dates, emails)."""
    return F.struct(*[extract(col, k).alias(k + "s") for k in LIST_KINDS])


def has_match(col: Column | str, kind: str) -> Column:
    """True when the text holds at least one match of `kind`; NULL text is false."""
    text = _text(col)
    hit = text.rlike(PRESENCE_PATTERNS[kind])
    guard = _GUARDS[kind]
    if guard is not None:
        hit = guard(text) & hit
    return F.coalesce(hit, F.lit(False))


def match_count(col: Column | str, kind: str) -> Column:
    """Number of non-overlapping matches of `kind` in the text (0 for NULL)."""
    return F.size(extract(col, kind))
