"""Personal data in text, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the text as it stands.
Then a chain of transducers undoes disguises: look-alike letters and invisible characters, spelled
digits, and words for "at" and "dot". Each keeps, for every character it writes, the place it came
from, so a match in the normalised text maps back to the exact source characters.

A NULL text is empty. All plain spans stay. A span of the normalised text is added unless a plain one of
its kind covers it, as a disguise often leaves a plain fragment of the identifier that it hides.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKE = str.maketrans(
    "АВЕЅІЈКМНОРСТУХаеѕіјорсухΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα",
    "ABESIJKMHOPCTYXaesijopcyxABEZHIKMNOPTYXoa",
)
FOREIGN = re.compile(r"[\u00ad\u0370-\u052f\u200b-\u200f\u2060\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]")
INVISIBLE = frozenset("\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff")

DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
SPELLED = re.compile(
    r"(?<![^\W_])(?:plus[\s,-]+)?(?:(?:{0}|[0-9])[\s,.-]+){{6,}}(?:{0}|[0-9]+)(?![^\W_])".format("|".join(DIGITS)), re.I
)
# Names in a row form one number, which may stand beside ordinary digits.
NAMES = re.compile(
    r"(?<![^\W_])(?:plus[\s,-]+(?=[0-9])|(?:plus[\s,-]+)?(?:{0})(?:[\s,-]+(?:{0}))*(?![^\W_]))".format("|".join(DIGITS)), re.I
)
DIGIT_DOT = re.compile(r"(?<=[0-9])\s+dot\s+(?=[0-9])", re.I)
WORD = re.compile(r"[a-z]+|[0-9]|\.", re.I)

# White space counts from its start only, so that a long run is read once.
AT = r"(?<!\s)\s*[\[({<]\s*(?:at|@|arroba)\s*[\])}>]\s*"
DOT = r"(?<!\s)\s*[\[({<]\s*(?:dot|punkt|point|punto|\.)\s*[\])}>]\s*"
BRACKETED = re.compile(rf"(?P<at>{AT})|(?P<dot>{DOT})", re.I)
# Without brackets, only a whole address with a "dot" in words counts. At most 64 characters, so 32
# parts, stand before its "at".
IN_WORDS = re.compile(
    r"(?<![\w.])[\w.+-]{1,64}(?: dot [\w.+-]{1,64}){0,31}(?: at |@)[\w-]{1,63}(?:(?: dot |\.)[\w-]{1,63})+(?!\w)", re.I
)
AT_OR_DOT = re.compile(r" (at|dot) ", re.I)

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; each character before an ``@`` is looked at once."""
    done, at = 0, text.find("@")
    while at >= 0:
        m = DOMAIN.match(text, at)
        before = text[done:at]
        size = len(before) - len(before.rstrip(LOCAL))
        if m and size:
            yield at - size, m.end()
        done = m.end() if m and size else at + 1
        at = text.find("@", done)


def ips(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield m.span()


def cards(text: str) -> Iterator[Span]:
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 38:
            digits = NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            yield m.span()


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = dict(zip(KINDS, (emails, ips, cards, phones)))


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


class Mapped:
    """Normalised text that knows the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.spans: list[Span] | None = None

    def rewrite(self, pattern: re.Pattern, change: Callable[[re.Match], list[tuple[str, Span]]]) -> None:
        """Replace each match by strings, each with the span of the current text it stands for."""
        parts, spans, done = [], [], 0
        for m in pattern.finditer(self.text):
            parts.append(self.text[done : m.start()])
            spans += self._sources(done, m.start())
            for new, (start, end) in change(m):
                parts.append(new)
                spans += [self.source(start, end)] * len(new)
            done = m.end()
        if parts:
            self.spans = spans + self._sources(done, len(self.text))
            self.text = "".join(parts) + self.text[done:]

    def _sources(self, start: int, end: int) -> list[Span]:
        return [(i, i + 1) for i in range(start, end)] if self.spans is None else self.spans[start:end]

    def source(self, start: int, end: int) -> Span:
        """The span of the source that ``start`` to ``end`` was made from."""
        return (start, end) if self.spans is None else (self.spans[start][0], self.spans[end - 1][1])


def _plain_letter(m: re.Match) -> list[tuple[str, Span]]:
    new = "" if m[0] in INVISIBLE else unicodedata.normalize("NFKC", m[0]).translate(LOOK_ALIKE)
    return [(new, m.span())]


def _digits(m: re.Match) -> list[tuple[str, Span]]:
    """Digits for their names; dots stay, other separators go."""
    out = []
    for w in WORD.finditer(m[0]):
        new = "+" if w[0].lower() == "plus" else DIGITS.get(w[0].lower(), w[0])
        out.append((new, (m.start() + w.start(), m.start() + w.end())))
    return out


def _bracketed(m: re.Match) -> list[tuple[str, Span]]:
    return [("@" if m["at"] else ".", m.span())]


def _address(m: re.Match) -> list[tuple[str, Span]]:
    if " dot " not in m[0].lower():
        return [(c, (i, i + 1)) for i, c in enumerate(m[0], m.start())]
    out, done = [], 0
    for w in AT_OR_DOT.finditer(m[0]):
        out += [(m[0][i], (m.start() + i, m.start() + i + 1)) for i in range(done, w.start())]
        out.append(("@" if w[1].lower() == "at" else ".", (m.start() + w.start(), m.start() + w.end())))
        done = w.end()
    return out + [(m[0][i], (m.start() + i, m.start() + i + 1)) for i in range(done, len(m[0]))]


def normalised(text: str) -> Mapped:
    """``text`` without its disguises. Most texts have none and pass through unchanged."""
    out = Mapped(text)
    if not text.isascii() and FOREIGN.search(text):
        out.rewrite(FOREIGN, _plain_letter)
    lowered = out.text.lower()
    if sum(lowered.count(name) for name in DIGITS) >= 4:
        out.rewrite(SPELLED, _digits)
    if "plus" in lowered or any(name in lowered for name in DIGITS):
        out.rewrite(NAMES, _digits)
    if "dot" in lowered:
        out.rewrite(DIGIT_DOT, lambda m: [(".", m.span())])
    if any(b in out.text for b in "[({<"):
        out.rewrite(BRACKETED, _bracketed)
    if " dot " in lowered:
        out.rewrite(IN_WORDS, _address)
    return out


def _only_a_word_more(text: str, span: Span, known: Span) -> bool:
    """Whether ``span`` adds just one digit name to a whole number, as in "+1 555 010 9999 - one of them"."""
    if not (span[0] <= known[0] and known[1] <= span[1]):
        return False
    more = text[span[0] : known[0]] + text[known[1] : span[1]]
    return more.strip(" \t\n,.()-").lower() in DIGITS


def find(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain spans and all spans of a text, by kind and in order."""
    base = {kind: list(finder(text)) for kind, finder in FINDERS.items()}
    plain = normalised(text)
    if plain.spans is None:
        return base, base
    every = {}
    for kind, finder in FINDERS.items():
        known = base[kind]
        more = {plain.source(*span) for span in finder(plain.text)} - set(known)
        covered = lambda x: any(k[0] <= x[0] and x[1] <= k[1] or _only_a_word_more(text, x, k) for k in known)
        every[kind] = sorted(known + [x for x in more if not covered(x)])
    return base, every


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in spans[kind])


FOUND = T.StructType([T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS])
FOUND = FOUND.add("base_sha256", T.StringType()).add("spans", T.StringType())


@F.pandas_udf(FOUND)
def _found(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        base, every = find(text or "")
        counts = [len(base[kind]) for kind in KINDS]
        rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(every)))
    return pd.DataFrame(rows, columns=FOUND.names)


def personal_data(text: Column | str) -> Column:
    """Struct of the plain matches' counts and digest, and ``spans`` with the disguised ones too."""
    return _found(text)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", personal_data("text").alias("found")).select("doc_id", "found.*")
