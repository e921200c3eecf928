"""Find personal data in whole texts, also where it is written in disguise.

Plain identifiers are found in the text as it is. For disguised ones a text is normalised
with a record of where each character comes from: look-alike letters and digits become
ASCII, "at" and "dot" in their usual disguises become the signs, and digits in words
become digits. The same detectors then read the normalised text, and what they find is mapped
back to the characters of the source.
"""

from __future__ import annotations

import pkgutil
import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from landward.llm.textmap import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_LOCAL = r"A-Za-z0-9._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset(re.findall(f"[{_LOCAL}]", "".join(map(chr, range(128)))))


def luhn(digits: str) -> bool:
    """Whether a digit string's check digit is right."""
    total = 0
    for n, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + n % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > end and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            if start < at:
                found.append((start, domain.end(), "email"))
                end = domain.end()
        at = text.find("@", max(at + 1, end))
    return found


def plain_spans(text: str) -> list[Span]:
    """(start, end, kind) of all plain identifiers, by start and then kind.

    Matches of one kind don't overlap; they are taken from the left, as long as they go. One
    that fails its check (an address part over 255, a wrong number of digits or check
    digit) is dropped and nothing inside it is tried.
    """
    found = _emails(text) if "@" in text else []
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*match.span(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


#: Letters that look like ASCII ones but have no compatibility form in Unicode: Cyrillic, then Greek.
LOOK_ALIKE = str.maketrans("асеорхуіјѕԁһԛԝАВЕКМНОРСТХІЈЅ" "ονικαρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                           "aceopxyijsdhqwABEKMHOPCTXIJS" "ovikapABEZHIKMNOPTYX")
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}
_WORD = "|".join(DIGIT_WORDS)

#: A spelled digit or a number, and a run of them after an optional "plus".
_NUMBER = rf"(?:\b(?:{_WORD})\b|(?<![0-9])[0-9]++)"
_RUN = re.compile(rf"(?i)(?:\bplus\b[ -]*+)?{_NUMBER}(?:(?:\.|[ ,()-]*+){_NUMBER})*+")
_PART = re.compile(rf"(?i)\b(?:{_WORD}|plus)\b|[0-9]++")
#: "at" in brackets, and "dot" in brackets or as a word, between parts of an address.
_AT = re.compile(rf"(?i)(?<=[{_LOCAL}])\s*+[\[({{<]\s*+(?:at|@)\s*+[\])}}>]\s*+(?=[a-z0-9-])")
_DOT_FORM = r"(?:\s*+[\[({<]\s*+(?:dot|\.)\s*+[\])}>]\s*+|\s++dot\s++)"
_DOT = re.compile(rf"(?i)(?<=[a-z0-9-]){_DOT_FORM}(?=[a-z0-9-])")
#: "at" as a word before a host that is written with such a dot.
_AT_WORD = re.compile(rf"(?i)(?<=[{_LOCAL}])(\s++at\s++)(?!(?:an?|our|that|the|this|your)\s)"
                      rf"([a-z0-9-]++(?:(?:{_DOT_FORM}|\.)[a-z0-9-]++)*+)")
#: Words that stand before "at" in plain sentences ("visit us at example dot com") and name no mailbox.
_NO_MAILBOX = frozenset("i me you he him she her it we us they them am is are was were be been".split())
_LAST_WORD = re.compile(rf"[{_LOCAL}]++\Z")
_ENDING = re.compile(rf"(?i){_DOT_FORM}([a-z0-9-]++)")
#: All endings of host names, as IANA lists them.
ENDINGS = frozenset(line.lower() for line in pkgutil.get_data(__package__, "top_level_domains.txt").decode().split("\n")
                    if line and not line.startswith("#"))
#: What any disguise of an address or a spelled number needs.
_HINT = re.compile(r"(?i)[\[({<]\s*+(?:at|@|dot|\.)\s*+[\])}>]|\sdot\s|"
                   rf"\bplus[ -]++(?:{_WORD}|[0-9])|[0-9](?:\.|[ ,()-]++)(?:{_WORD})\b|"
                   rf"\b(?:{_WORD})(?:\.|[ ,()-]++)(?:(?:{_WORD})\b|[0-9])")
_FOREIGN = re.compile("[^\x00-\u024F\u2000-\u206F]")


class Tape:
    """A text under rewriting, with the source range of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = list(range(len(text)))
        self.ends = list(range(1, len(text) + 1))

    def replace(self, changes: list[tuple[int, int, str]]) -> Tape:
        """Replace ranges, given from left to right; each new character stands for its whole range."""
        made, at = Tape(""), 0
        text, starts, ends = [], [], []
        for start, end, new in [*changes, (len(self.text), len(self.text), "")]:
            text += [self.text[at:start], new]
            starts += self.starts[at:start] + [self.starts[start] if start < end else 0] * len(new)
            ends += self.ends[at:start] + [self.ends[end - 1] if start < end else 0] * len(new)
            at = end
        made.text, made.starts, made.ends = "".join(text), starts, ends
        return made


def _ascii(char: str) -> str:
    """The ASCII character or characters that a look-alike stands for, or itself."""
    folded = unicodedata.normalize("NFKC", char).translate(LOOK_ALIKE)
    if folded.isascii():
        return folded
    return str(unicodedata.digit(char)) if char.isdigit() else char


def _spoken_numbers(text: str) -> list[tuple[int, int, str]]:
    """Changes that turn spelled digits next to other digits, and "plus" before them, into signs.

    Each digit keeps the place of its own word. Spaces, commas and hyphens beside a word are left out.
    """
    changes = []
    for run in _RUN.finditer(text):
        parts = list(_PART.finditer(text, *run.span()))
        if len(parts) == 1:
            continue
        spelled = [not part[0][0].isdigit() for part in parts]
        for n, part in enumerate(parts):
            if spelled[n]:
                changes.append((*part.span(), DIGIT_WORDS.get(part[0].lower(), "+")))
            if n + 1 < len(parts) and (spelled[n] or spelled[n + 1]):
                start, end = part.end(), parts[n + 1].start()
                if start < end and not text[start:end].strip(" ,-"):
                    changes.append((start, end, ""))
    return changes


def _names_mailbox(text: str, end: int) -> bool:
    """Whether the word that ends at a position can be the name of a mailbox."""
    return _LAST_WORD.search(text[max(0, end - 8):end])[0].lower() not in _NO_MAILBOX


def normalise(text: str) -> Tape:
    """The text with disguises undone: letters first, then at and dot, then spelled digits."""
    tape = Tape(text)
    tape = tape.replace([(n, n + 1, new) for n, char in enumerate(text) if not char.isascii()
                         for new in [_ascii(char)] if new != char])
    signs = [(*match.span(), "@") for match in _AT.finditer(tape.text)]
    signs += [(*match.span(1), "@") for match in _AT_WORD.finditer(tape.text)
              if _names_mailbox(tape.text, match.start())
              and any(ending.lower() in ENDINGS for ending in _ENDING.findall(match[2]))]
    signs += [(*match.span(), ".") for match in _DOT.finditer(tape.text)]
    tape = tape.replace(sorted(signs))
    return tape.replace(_spoken_numbers(tape.text))


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the normalised text shows, as source ranges.

    They touch no plain ones, but for addresses in one word that a foreign letter cut short: there
    the whole address is added to the plain part of it.
    """
    if not (_HINT.search(text) or (not text.isascii() and _FOREIGN.search(text))):
        return []
    tape = normalise(text)
    taken = sorted(plain)
    added = []
    for start, end, kind in plain_spans(tape.text):
        source = tape.starts[start], tape.ends[end - 1]
        near = bisect_right(taken, (source[1], -1))
        touched = [span for span in taken[max(0, near - len(KINDS)):near] if span[0] < source[1] and span[1] > source[0]]
        if not touched or (kind == "email" and (*source, kind) not in touched and len(text[slice(*source)].split()) == 1
                           and all(source[0] <= a and b <= source[1] for a, b, _ in touched)):
            added.append((*source, kind))
    return added


FOUND = T.StructType([T.StructField(name, T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())])))
    for name in ("plain", "disguised")])


def _rows(spans: list[Span]) -> list[dict]:
    return [{"start": start, "end": end, "kind": kind} for start, end, kind in spans]


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """docs with the spans of personal data in its whole texts.

    `plain` holds e-mail addresses, IP addresses, card numbers and phone numbers as they
    stand, `disguised` those that only the normalised text shows. Positions count code points; `end` is exclusive. Null and empty texts have none.
    """
    def compute(texts: pa.Array) -> list:
        plain = [plain_spans(text or "") for text in texts.to_pylist()]
        hidden = [disguised_spans(text or "", spans) for text, spans in zip(texts.to_pylist(), plain, strict=True)]
        return [[_rows(spans) for spans in plain], [_rows(spans) for spans in hidden]]
    return map_texts(docs, compute, FOUND, keep)


def redact(docs: DataFrame) -> DataFrame:
    """docs with each piece of personal data replaced by its kind in brackets, as in `[email]`.

    Overlapping pieces become one, named for the first. If docs has n_chars, it is counted anew.
    """
    def clean(text: str | None) -> str | None:
        if not text:
            return text
        plain = plain_spans(text)
        parts, at = [], 0
        for start, end, kind in sorted(plain + disguised_spans(text, plain)):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def compute(texts: pa.Array) -> list:
        done = [clean(text) for text in texts.to_pylist()]
        return [done] if not counted else [done, [None if text is None else len(text) for text in done]]

    counted = "n_chars" in docs.columns
    new = [T.StructField("text", T.StringType())] + [T.StructField("n_chars", T.LongType())] * counted
    return map_texts(docs, compute, T.StructType(new)).select(docs.columns)
