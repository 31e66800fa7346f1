"""Personal data by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, schemes and words
that announce an account. A parser for each kind of anchor then finds the borders of what stands
there and validates it, so the costly rules see only a few characters around anchors.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.tables import read_source

KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]
# Words that announce an account number, in the languages of the corpus.
ACCOUNT_CUES = ("account", "acct", "iban", "konto", "compte", "cuenta")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER_RUN = re.compile(r"[0-9. -]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{1,9}\Z")
AFTER_SCHEME = re.compile(r"[^\s<>\"'|]+")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
ACCOUNT = re.compile(r"(?: (?:no|nr|number|id))?\.? ?[:=#]? ?([0-9](?:[ -]?[0-9]){5,19})")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ["@", "+", "://", *"0123456789"]:
        found.add_word(anchor, ("number" if anchor.isdigit() else anchor, len(anchor)))
    for cue in ACCOUNT_CUES:
        for written in (cue, cue.capitalize(), cue.upper()):
            found.add_word(written, ("cue", len(cue)))
    found.make_automaton()
    return found


def digits(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def passes_luhn(number: str) -> bool:
    doubled = [int(x) * (1 + place % 2) for place, x in enumerate(reversed(number))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def passes_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1


def _at_cue(text: str, after: int) -> tuple[int, int] | None:
    """The account number or IBAN that follows a cue."""
    start = re.compile(r"(?: (?:no|nr|number))?\.? ?[:=#]? ?").match(text, after).end()
    if (found := IBAN.match(text, start)) and passes_iban(found[0]):
        return found.span()
    found = ACCOUNT.match(text, after)
    return found.span(1) if found else None


_anchors = _automaton()


def find_personal(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data in a text, by start and then by kind."""
    text = text or ""
    spans, email_end, phone_end, number_end, url_end = [], 0, 0, 0, 0
    # Of the last word with a scheme: its end, its last at-sign and the host behind that. A word is searched once.
    word_end, sign, behind_sign = 0, -1, None
    for last, (anchor, size) in _anchors.iter(text):
        at = last + 1 - size
        if anchor == "number":
            if at < number_end:
                continue
            number_end = NUMBER_RUN.match(text, at).end()
            spans += [(x.start(), 1, x.end()) for x in IP.finditer(text, at, number_end)
                      if all(len(part) < 4 and int(part or 0) <= 255 for part in re.split(r"\.0*", "." + x[0])[1:])]
            spans += [(x.start(), 2, x.end()) for x in CARD.finditer(text, at, number_end)
                      if 14 <= len(number := digits(x[0])) <= 19 and passes_luhn(number)]
        elif anchor == "@":
            start = at
            while start > email_end and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                email_end = domain.end()
                spans.append((start, 0, email_end))
        elif anchor == "+":
            if at >= phone_end and (phone := PHONE.match(text, at)):
                phone_end = phone.end()
                if 10 <= len(digits(phone[0])) <= 15:
                    spans.append((at, 3, phone_end))
        elif anchor == "://":
            if at < url_end or not (scheme := SCHEME.search(text, max(0, at - 10), at)):
                continue
            if last + 1 >= word_end and (rest := AFTER_SCHEME.match(text, last + 1)):
                word_end, sign = rest.end(), text.rfind("@", last + 1, rest.end())
                behind_sign = DOMAIN.match(text, sign + 1, word_end) if sign >= 0 else None
            if behind_sign if sign > last else DOMAIN.match(text, last + 1, word_end):
                url_end = end = word_end
                while text[end - 1] in ".,;:!?)":
                    end -= 1
                spans.append((scheme.start(), 4, end))
        elif found := _at_cue(text, last + 1):
            spans.append((found[0], 5, found[1]))
    return sorted(spans)


def written_spans(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_personal(docs: DataFrame) -> DataFrame:
    """Counts and spans of personal data for every row of ``docs``.

    ``spans`` lists kind:start:end in code points, end exclusive; ``base_sha256`` is over the
    kinds in ``BASE_KINDS`` alone. Null and empty texts have no spans; every row gives one row.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [find_personal(text) for text in frame.text]
            base = [[x for x in spans if x[1] < len(BASE_KINDS)] for spans in found]
            yield pd.DataFrame(
                {"doc_id": frame.doc_id} | {f"n_{name}": [sum(x[1] == kind for x in spans) for spans in base] for kind, name in enumerate(BASE_KINDS)}
                | {"base_sha256": [hashlib.sha256(written_spans(x).encode()).hexdigest() for x in base],
                   "spans": [written_spans(x) for x in found]})

    counts = ", ".join(f"n_{name} long" for name in BASE_KINDS)
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id long, {counts}, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    return scan_personal(read_source(spark, source_dir, "documents", ["doc_id", "text"]))
