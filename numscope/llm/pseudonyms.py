"""Format-preserving pseudonyms for personal data in text.

Validated values (payment cards, phone and social security numbers, e-mail and
IP addresses, account numbers, dates, access tokens) are replaced by others of the same
format: a keyed Feistel network permutes all values of a format among
themselves.  Equal values get equal pseudonyms in every document, so records
stay linked, and who holds the key can turn them back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
RESULT = "text string, n_found int, kinds array<string>"
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # 1900-01-01 to 2099-12-31


class Permutation:
    """A keyed permutation of 0 to size - 1, and its inverse."""

    def __init__(self, key: bytes, size: int, label: str) -> None:
        self.size = size
        self.half = max(1, ((size - 1).bit_length() + 1) // 2)
        self.key = hashlib.blake2b(f"{label}:{size}".encode(), key=key, digest_size=32).digest()

    def _scrambled(self, half: int, i: int) -> int:
        block = half.to_bytes((self.half + 7) // 8, "big") + bytes([i])
        digest = hashlib.blake2b(block, key=self.key, digest_size=(self.half + 7) // 8).digest()
        return int.from_bytes(digest, "big") & ((1 << self.half) - 1)

    def _pass(self, x: int, back: bool) -> int:
        left, right = x >> self.half, x & ((1 << self.half) - 1)
        for i in range(ROUNDS):
            if back:
                left, right = right ^ self._scrambled(left, ROUNDS - 1 - i), left
            else:
                left, right = right, left ^ self._scrambled(right, i)
        return left << self.half | right

    def __call__(self, x: int, back: bool = False) -> int:
        x = self._pass(x, back)
        while x >= self.size:  # walk on until the value is in the domain again
            x = self._pass(x, back)
        return x


def luhn_digit(digits: str) -> str:
    """The check digit that completes a payment card number."""
    total = sum(sum(divmod(2 * int(c), 10)) if i % 2 == 0 else int(c) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def read_date(value: str) -> tuple[tuple[str, str, int], int] | None:
    """The form of a valid date (order, mark and least digits of a part) and
    its number of days since 1900-01-01."""
    mark = re.search(r"\D", value)[0]
    parts = value.split(mark)
    digits = min(map(len, parts))
    if digits == 1 and any(p[0] == "0" for p in parts):
        return None
    for order in ("Ymd",) if len(parts[0]) == 4 else ("dmY", "mdY"):
        of = dict(zip(order, map(int, parts)))
        try:
            day = dt.date(of["Y"], of["m"], of["d"]).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < DAYS:
            return (order, mark, digits), day
    return None


def write_date(form: tuple[str, str, int], day: int) -> str:
    order, mark, digits = form
    date = dt.date.fromordinal(FIRST_DAY + day)
    of = {"Y": date.year, "m": date.month, "d": date.day}
    return mark.join([f"{of[c]:0{digits}d}" for c in order])


class Pseudonymizer:
    """Replaces values by pseudonyms of their format, or turns them back."""

    def __init__(self, key: str, back: bool = False) -> None:
        self.key, self.back = hashlib.blake2b(key.encode()).digest(), back
        self.permutation = lru_cache(4096)(lambda size, label: Permutation(self.key, size, label))

    def number(self, digits: str, label: str, radix: int = 10) -> str:
        """Permute the numerals of one length among themselves."""
        x = self.permutation(radix ** len(digits), label)(int(digits, radix), self.back)
        out = ""
        for _ in digits:
            x, d = divmod(x, radix)
            out = "0123456789abcdefghijklmnopqrstuvwxyz"[d] + out
        return out

    def card(self, value: str) -> str | None:
        digits = re.sub(r"\D", "", value)
        if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        body = self.number(digits[:-1], "card")
        return _refill(value, body + luhn_digit(body))

    def phone(self, value: str) -> str | None:
        """The country code stays."""
        code = re.match(r"(?:\+\d{1,3}|1)(?=[ .(-])|\+?", value)[0]
        digits = re.sub(r"\D", "", value[len(code):])
        return code + _refill(value[len(code):], self.number(digits, "phone")) if 7 <= len(digits) <= 14 else None

    def ssn(self, value: str) -> str | None:
        """US social security and taxpayer numbers; no part is all zeros."""
        if not SSN.fullmatch(value):
            return None
        new = _refill(value, self.number(value.replace("-", ""), "ssn"))
        while not SSN.fullmatch(new):  # walk on to the next valid number
            new = _refill(value, self.number(new.replace("-", ""), "ssn"))
        return new

    def ip(self, value: str) -> str | None:
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255 or any(str(p) != s for p, s in zip(parts, value.split("."))):
            return None
        return ".".join(map(str, self.permutation(1 << 32, "ip")(int.from_bytes(bytes(parts), "big"), self.back)
                            .to_bytes(4, "big")))

    def email(self, value: str) -> str:
        """Letters and digits of the name and the host change; punctuation,
        case and the last label of the host stay."""
        name, host = value.split("@")
        host, top = host.rsplit(".", 1)
        return f"{self.letters(name)}@{self.letters(host)}.{top}"

    def letters(self, value: str) -> str:
        for pattern, radix, label in ((r"[0-9]", 10, "digits"), (r"[a-zA-Z]", 26, "letters")):
            found = re.findall(pattern, value)
            if found and radix == 10:
                new = iter(self.number("".join(found), label))
            elif found:
                x = 0
                for c in found:
                    x = x * 26 + ord(c.lower()) - 97
                x, out = self.permutation(26 ** len(found), label)(x, self.back), []
                for _ in found:
                    x, d = divmod(x, 26)
                    out.append(chr(97 + d))
                new = iter(reversed(out))
            value = re.sub(pattern, lambda m: next(new).upper() if m[0].isupper() else next(new), value)
        return value

    def token(self, value: str) -> str | None:
        """Hexadecimal secrets with both letters and digits."""
        if value.isdigit() or value.isalpha() or value not in (value.lower(), value.upper()):
            return None
        new = self.number(value.lower(), "token", 16)
        return new.upper() if value != value.lower() else new

    def date(self, value: str) -> str | None:
        """Valid dates from 1900 to 2099, written year first, day first or,
        where that is no date, month first."""
        found = read_date(value)
        if not found:
            return None
        form, day = found
        while True:  # walk on until the new date is read in the same form
            day = self.permutation(DAYS, "date")(day, self.back)
            new = write_date(form, day)
            if read_date(new) == (form, day):
                return new

    def iban(self, value: str) -> str | None:
        """Account numbers with a valid checksum; the country stays."""
        plain = value.replace(" ", "")
        if not 15 <= len(plain) <= 34 or _mod97(plain[4:] + plain[:4]) != 1:
            return None
        body = self.letters(plain[4:])
        check = 98 - _mod97(body + plain[:2] + "00")
        return _refill(value, f"{plain[:2]}{check:02d}{body}", r"[0-9A-Z]")

    def replace(self, text: str) -> tuple[str, list[str]]:
        """The text with pseudonyms, and the kind of each value found."""
        kinds: list[str] = []

        def swap(m: re.Match) -> str:
            kind = m.lastgroup
            new = METHODS[kind](self, m[0])
            if new is None:
                return m[0]
            kinds.append(kind)
            return new

        out, done = [], 0
        while hint := HINT.search(text, done):
            start = hint.start()
            while start > done and not text[start - 1].isspace():
                start -= 1
            end = WORD_END.search(text, hint.end()).end()
            out += text[done:start], VALUES.sub(swap, text[start:end])
            done = end
        return "".join(out) + text[done:], kinds


# every value has a digit or an @; only the words around those are searched
HINT = re.compile(r"[0-9@]+(?:[^0-9@]{1,40}[0-9@]+)*")
WORD_END = re.compile(r"\S*")
METHODS: dict[str, Callable[[Pseudonymizer, str], str | None]] = {
    k: getattr(Pseudonymizer, k) for k in ("email", "iban", "token", "date", "ssn", "ip", "card", "phone")}
SSN = re.compile(r"(?!000|666)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}")
VALUES = re.compile(r"""
    (?P<email>[\w.+%-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
  | (?P<iban>\b[A-Z]{2}[0-9]{2}(?:[ ]?[0-9A-Z]{4}){2,7}(?:[ ]?[0-9A-Z]{1,3})?\b)
  | (?P<token>\b[0-9a-fA-F]{32,128}\b)
  | (?P<date>\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4}
             |[0-9]{2}-[0-9]{2}-[0-9]{4}|(?<![0-9][./])(?:[0-9]{1,2}/[0-9]{1,2}/|[0-9]{1,2}\.[0-9]{1,2}\.)[0-9]{4})(?![0-9]))
  | (?P<ssn>(?<![\w.+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))
  | (?P<ip>(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9]))
  | (?P<card>(?<![\w.+-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![\w-]))
  | (?P<phone>(?<!\w)\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?!\w)
             |(?<!\w)\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9](?:[ .-]?[0-9]){5,12}(?!\w)
             |(?<!\w)\([0-9]{3}\)[ ]?[0-9]{3}[ .-][0-9]{4}(?!\w)
             |(?<![\w.+-])(?:1-)?[0-9]{3}-[0-9]{3}-[0-9]{4}(?![\w-])
             |(?<![\w.+-])(?:1\.)?[0-9]{3}\.[0-9]{3}\.[0-9]{4}(?![\w-]|\.[0-9]))
""", re.X)


def _refill(value: str, new: str, pattern: str = r"[0-9]") -> str:
    """Put new characters into the places of the old ones, spacing kept."""
    chars = iter(new)
    return re.sub(pattern, lambda m: next(chars), value)


def _mod97(value: str) -> int:
    return int("".join(str(int(c, 36)) for c in value)) % 97


def pseudonymize(text: Column, key: str, back: bool = False) -> Column:
    """A struct of the whole ``text`` with pseudonyms, ``n_found`` and the
    ``kinds`` found in order.  ``back`` restores the original text.  A null
    text stays null; text without personal data stays as it is."""

    @F.pandas_udf(RESULT)
    def swap(texts: pd.Series) -> pd.DataFrame:
        names = Pseudonymizer(key, back)
        rows = [(None, []) if t is None else names.replace(t) for t in texts]
        return pd.DataFrame({"text": [t for t, _ in rows], "n_found": [len(k) for _, k in rows],
                             "kinds": [k for _, k in rows]})

    return swap(text)
