"""Personal data replaced by pseudonyms of the same format.

Numbers that pass their own checks (payment cards, bank accounts, network
addresses, phone and social security numbers), real dates and the names in mail
addresses are permuted with a key within their format. A pseudonym is valid
again, and equal values have equal pseudonyms in all documents, however they are
punctuated, so records stay linked. Without the key none can be turned back.
"""

from __future__ import annotations

import re
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from facetflow.llm.bytetext import Texts, add_columns
from facetflow.llm.permutation import permute, round_keys

FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()

#: Mail addresses are found by their @ and host. The name before it is read backwards, so long unbroken text is passed once.
MAIL_HOST = re.compile(r"@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: The mail standard allows 64 characters, but where a space is missing other text runs into the name.
LONGEST_NAME = 1000

#: What else may be personal data; a candidate counts only if the check of its kind accepts it.
CANDIDATE = re.compile(
    r"""(?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)
    |(?<!\w)(?P<account>[A-Z]{2}\d{2}(?:\ ?[A-Z0-9]){11,30})(?!\w)
    |(?<![\w.])(?P<date>\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})(?![\w]|\.\d)
    |(?<![\w-])(?P<social>\d{3}-\d{2}-\d{4})(?![\w-])
    |(?<![\w+])(?P<card>\d(?:[ -]?\d){12,18})(?!\w)
    |(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}|(?:\(\d{3}\)\ ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\w)""",
    re.VERBOSE,
)

#: How a card number is usually written. Beside other numbers only these forms count, as lists of
#: small numbers or years hold many runs of digits that pass the check by chance.
WRITTEN_CARD = re.compile(
    r"""(?!19|20)(?:\d{13,19}
    |\d{4}([ -])(?:\d{4}\1\d{4}\1(?:\d{4}\1\d{3}|\d{1,4})|\d{6}\1\d{4,5}|\d{4}\1\d{5})
    |\d{8}[ -]\d{8}|\d{6}[ -]\d{10,13})""",
    re.VERBOSE,
)
WORD = re.compile(r"\w+")
#: The one form of phone number that more digits can follow as if all were a card number.
SHORT_PHONE = re.compile(r"\d{3}-\d{3}-\d{4}(?!\w)")
SLASHED = re.compile(r"(?<![\w.])\d{1,2}/\d{1,2}/\d{4}(?![\w]|\.\d)")


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number agrees with the others."""
    doubled = [int(c) * 2 for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def bank_check(account: str) -> int:
    """The remainder by 97 of a bank account with its first four characters moved to the end; 1 if valid."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def place_of(text: str, order: str) -> int | None:
    """The number of a date written in this order; None if it is no real date or too far off."""
    parts = dict(zip(re.findall("[Ymd]", order), map(int, re.split(r"\D", text)), strict=True))
    try:
        place = date(parts["Y"], parts["m"], parts["d"]).toordinal() - FIRST_DAY
    except ValueError:
        return None
    return place if 0 <= place < DAYS else None


def has_day_first(text: str) -> bool:
    """Whether some dates with slashes can only have the day first, and none only the month."""
    found = [(place_of(x, "%d/%m/%Y") is None, place_of(x, "%m/%d/%Y") is None) for x in SLASHED.findall(text)]
    return (False, True) in found and (True, False) not in found


def next_mail(text: str, at: int) -> tuple[int, int] | None:
    """Start and end of the first mail address from `at` on; its name is at most `LONGEST_NAME` characters."""
    for m in MAIL_HOST.finditer(text, at):
        start = m.start()
        while start > max(at, m.start() - LONGEST_NAME) and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < m.start():
            return start, m.end()
    return None


class Pseudonyms:
    """Pseudonyms under one key."""

    def __init__(self, key: str):
        self.key = key
        self.day_first = False  # in the text at hand
        self.tried = 0  # up to here, every word was tried as the start of a card number

    def number(self, kind: str, value: int, n: int) -> int:
        return int(permute(np.array([value], np.uint64), n, round_keys(f"{self.key}/{kind}"))[0])

    def letters(self, kind: str, text: str) -> str:
        """Each digit, small and capital letter becomes another of its class; the rest stays."""
        out, at = [], 0
        while at < len(text):
            # As many characters as one number can hold, read with a digit of its own base for each.
            value, n, sizes = 0, 1, []
            while at + len(sizes) < len(text) and n < 1 << 56:
                c = text[at + len(sizes)]
                low, size = ("0", 10) if "0" <= c <= "9" else ("a", 26) if "a" <= c <= "z" else ("A", 26) if "A" <= c <= "Z" else (c, 1)
                value, n = value * size + ord(c) - ord(low), n * size
                sizes.append((low, size))
            value, part = self.number(f"{kind}/{at}", value, n), []
            for low, size in reversed(sizes):
                value, rest = divmod(value, size)
                part.append(chr(ord(low) + rest))
            out += reversed(part)
            at += len(sizes)
        return "".join(out)

    def email(self, text: str) -> str:
        name, _, host = text.partition("@")
        return f"{self.letters('email', name)}@{host}"

    def address(self, text: str) -> str | None:
        parts = list(map(int, text.split(".")))
        if max(parts) > 255:
            return None
        value = self.number("address", int.from_bytes(bytes(parts), "big"), 1 << 32)
        return ".".join(map(str, value.to_bytes(4, "big")))

    def account(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if not 15 <= len(plain) <= 34 or bank_check(plain) != 1:
            return None
        body = self.letters("account", plain[4:])
        check = 98 - bank_check(f"{plain[:2]}00{body}")
        return laid_out(f"{plain[:2]}{check:02}{body}", text)

    def card(self, text: str) -> str | None:
        plain = re.sub(r"\D", "", text)
        if not luhn(plain) or len(set(plain)) == 1:
            return None
        body = self.letters("card", plain[:-1])
        return laid_out(next(body + c for c in "0123456789" if luhn(body + c)), text)

    def phone(self, text: str) -> str:
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d|", text)[0]
        rest = text[len(country) :]
        return country + laid_out(self.letters("phone", re.sub(r"\D", "", rest)), rest)

    def social(self, text: str) -> str | None:
        area, group, serial = map(int, text.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return None
        place = area - 1 - (area > 666)
        value = self.number("social", (place * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999)
        place, rest = divmod(value, 99 * 9999)
        return f"{place + 1 + (place >= 665):03}-{rest // 9999 + 1:02}-{rest % 9999 + 1:04}"

    def date(self, text: str) -> str | None:
        """Dates with slashes have the month first, unless that is no real date or the text has others with the day first."""
        if "/" not in text:
            return self.day(text, "%Y-%m-%d" if "-" in text else "%d.%m.%Y")
        orders = ["%m/%d/%Y", "%d/%m/%Y"]
        return next((out for order in (orders[::-1] if self.day_first else orders) if (out := self.day(text, order))), None)

    def day(self, text: str, order: str) -> str | None:
        if (place := place_of(text, order)) is None:
            return None
        return date.fromordinal(FIRST_DAY + self.number("date", place, DAYS)).strftime(order)

    def written_card(self, m: re.Match) -> tuple[int, int, str, str] | None:
        """The first valid card number in its usual form that begins inside a candidate."""
        for first in WORD.finditer(m.string, max(m.start(), self.tried), m.end()):
            self.tried = first.end()
            if first.end() - first.start() < 4:  # no written form begins with fewer digits
                continue
            words = WORD.finditer(m.string, first.start(), first.start() + 23)  # 19 digits in five groups
            for end in reversed([x.end() for x in words]):
                value = m.string[first.start() : end]
                if not WORD.match(m.string, end) and WRITTEN_CARD.fullmatch(value) and (out := self.card(value)):
                    return first.start(), end, "card", out
        return None

    def read(self, m: re.Match, whole: bool) -> tuple[int, int, str, str] | None:
        """Start, end, kind and pseudonym of the value in a candidate, which may hold words before or after it.

        Without `whole`, a card number counts only in its usual form.
        """
        kind = m.lastgroup
        if kind == "card" and (found := self.written_card(m)):
            return found
        if (kind != "card" or whole) and (out := getattr(self, kind)(m[0])) is not None:
            return *m.span(), kind, out
        if kind == "card" and (part := SHORT_PHONE.match(m.string, m.start(), m.end())):
            return *part.span(), "phone", self.phone(part[0])
        if kind == "account":
            for end in reversed([x.end() for x in WORD.finditer(m.string, *m.span())][:-1]):
                part = CANDIDATE.fullmatch(m.string, m.start(), end)
                if part and part.lastgroup in ("account", "phone") and (out := getattr(self, part.lastgroup)(part[0])) is not None:
                    return *part.span(), part.lastgroup, out
        return None

    def replace(self, text: str) -> tuple[str, list[str]]:
        """The text with pseudonyms, and the kind of each value replaced."""
        kinds: list[str] = []
        parts: list[str] = []
        at = done = refused = self.tried = 0
        self.day_first = "/" in text and has_day_first(text)
        m, mail = CANDIDATE.search(text), next_mail(text, 0)
        while m or mail:
            if mail and (not m or mail[0] <= m.start()):
                start, at = mail
                parts += [text[done:start], self.email(text[start:at])]
                kinds.append("email")
                done = at
            elif found := self.read(m, m.start() >= refused):
                start, at, kind, new = found
                parts += [text[done:start], new]
                kinds.append(kind)
                done = at
            else:  # a value may begin at the next word
                refused = m.end() if m.start() >= refused else refused
                at = WORD.search(text, m.start()).end()
            if m and m.start() < at:
                m = CANDIDATE.search(text, at)
            if mail and mail[0] < at:
                mail = next_mail(text, at)
        return "".join([*parts, text[done:]]), kinds


def laid_out(characters: str, like: str) -> str:
    """`characters` with the punctuation and spaces of `like`."""
    left = iter(characters)
    return "".join(next(left) if c.isalnum() else c for c in like)


def pseudonymize(docs: DataFrame, key: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with pseudonyms in `text`.

    Adds `n_replaced` and `kinds` (sorted and comma-joined, empty without any).
    Null texts stay null. All else in a text stays as it is, numbers that fail
    their check included.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != text]

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column(text)
        texts = Texts.of(column)
        marks = np.concatenate([[0], np.cumsum((texts.data - np.uint8(48) < 10) | (texts.data == 64))])
        worth = marks[texts.offsets[1:]] > marks[texts.offsets[:-1]]  # only these hold a digit or an @
        new, kinds, names = column.to_pylist(), [[]] * len(texts), Pseudonyms(key)
        for i in np.flatnonzero(worth).tolist():
            new[i], kinds[i] = names.replace(new[i])
        return [pa.array(new, pa.string()), pa.array(list(map(len, kinds)), pa.int64()), pa.array([",".join(sorted(set(x))) for x in kinds], pa.string())]

    return add_columns(docs, text, f"`{text}` string, n_replaced long, kinds string", run, keep)


def pseudonymize_documents(spark: SparkSession, folder: str, key: str = "corpus-1") -> DataFrame:
    """Every document with pseudonyms for its personal data. Keep the key secret and pass your own."""
    return pseudonymize(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), key)
