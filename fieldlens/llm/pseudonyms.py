"""Replaces personal data by keyed pseudonyms of the same format.

Every value is validated, numbered within all values of its format and moved to another
number by a keyed permutation, so a card number stays a valid card number and a date a
date.  Equal values get equal pseudonyms in every document, different ones different
pseudonyms, and the owner of the key can map them back.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterator
from hashlib import shake_256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.arrays import slices

_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY
_LETTERS = "abcdefghijklmnopqrstuvwxyz"

PATTERN = re.compile(r"""
    (?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<secret>(?<![0-9A-Za-z])(?=[0-9A-Fa-f]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z]))
  | (?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
  | (?P<date>(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!\d))
  | (?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})
        (?:[ .-]?\d{3}[ .-]?\d{4}|(?:[ .-]?\d{2,4}){2,4})(?!\d)
      |(?<![\w(])(?:\(\d{3}\)[ ]?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d))
  | (?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))
  | (?P<number>(?<![\w.])\d(?:[ -]?\d){12,18}(?![\d]))
""", re.VERBOSE)

_MARK = re.compile(r"[\d@]")


class Permutation:
    """Keyed permutations of ``range(size)`` by a balanced Feistel network.

    The network permutes the next power of four; a result outside the range goes
    through it again, which keeps the map one-to-one.
    """

    def __init__(self, key: str, rounds: int = 8):
        self._key, self._rounds = shake_256(key.encode()).digest(64), rounds

    def _round(self, value: int, tweak: str, mask: int) -> int:
        width = (mask.bit_length() + 7) // 8
        data = self._key + value.to_bytes(width, "big") + tweak.encode()
        return int.from_bytes(shake_256(data).digest(width), "big") & mask

    def __call__(self, value: int, size: int, tweak: str, back: bool = False) -> int:
        if size < 2:
            return value
        half = ((size - 1).bit_length() + 1) // 2
        mask = (1 << half) - 1
        steps = range(self._rounds)
        while True:
            left, right = value >> half, value & mask
            for step in reversed(steps) if back else steps:
                if back:
                    left, right = right ^ self._round(left, f"{tweak}{size}/{step}", mask), left
                else:
                    left, right = right, left ^ self._round(right, f"{tweak}{size}/{step}", mask)
            value = left << half | right
            if value < size:
                return value


def luhn_digit(digits: str) -> str:
    """Check digit for the digits before it."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (2 if i % 2 == 0 else 1)
        total += value - 9 if value > 9 else value
    return str(-total % 10)


def _spread(alphabets: list[str], text: str, permute, tweak: str, back: bool) -> str:
    """Permutes ``text``, whose characters come from one alphabet each."""
    number, size = 0, 1
    for char, alphabet in zip(text, alphabets, strict=True):
        number, size = number * len(alphabet) + alphabet.index(char), size * len(alphabet)
    number, out = permute(number, size, tweak, back), []
    for alphabet in reversed(alphabets):
        number, at = divmod(number, len(alphabet))
        out.append(alphabet[at])
    return "".join(reversed(out))


def _digits(text: str, permute, tweak: str, back: bool, keep: int = 0) -> str:
    """Permutes the digits of ``text`` after the first ``keep``; other characters stay."""
    digits = re.sub(r"\D", "", text)
    if tweak == "number" and luhn_digit(digits[:-1]) == digits[-1]:
        moved = _spread(["0123456789"] * (len(digits) - 1), digits[:-1], permute, "card", back)
        moved += luhn_digit(moved)
    elif tweak == "number":
        # Numbers without a valid check digit are permuted among themselves.
        alphabets = ["0123456789"] * len(digits)
        moved = _spread(alphabets, digits, permute, tweak, back)
        while luhn_digit(moved[:-1]) == moved[-1]:
            moved = _spread(alphabets, moved, permute, tweak, back)
    else:
        moved = digits[:keep] + _spread(["0123456789"] * (len(digits) - keep), digits[keep:],
                                        permute, tweak, back)
    rest = iter(moved)
    return re.sub(r"\d", lambda _: next(rest), text)


def _date(text: str, permute, back: bool) -> str:
    """A date with slashes is read day first, and month first only if that fails."""
    orders = ["%Y-%m-%d"] if text[4] == "-" else ["%d/%m/%Y", "%m/%d/%Y"] if text[2] == "/" else ["%d.%m.%Y"]
    for order in orders:
        try:
            day = datetime.datetime.strptime(text, order).toordinal() - _FIRST_DAY
            break
        except ValueError:
            continue
    else:
        return text
    if not 0 <= day < _DAYS:
        return text
    while True:
        day = permute(day, _DAYS, "date", back)
        date = datetime.date.fromordinal(day + _FIRST_DAY)
        # Month-first dates are permuted among those that cannot be read day first.
        if order != "%m/%d/%Y" or date.day > 12:
            return date.strftime(order)


def pseudonym(kind: str, text: str, permute: Permutation, back: bool = False) -> str:
    """The pseudonym of one value, or with ``back`` the value of a pseudonym.

    A value that is not valid in its format (an octet above 255, a 31st of June) is
    returned as it is.  Digits of another script stay in the script of the first one.
    """
    if not text.isascii():
        plain = re.sub(r"\d", lambda digit: str(int(digit[0])), text)
        first = re.search(r"\d", text)[0]
        moved = pseudonym(kind, plain, permute, back)
        zero = ord(first) - int(first)
        return text if moved == plain else re.sub(r"\d", lambda digit: chr(zero + int(digit[0])), moved)
    if kind == "email":
        local, domain = text.split("@")
        alphabets = ["0123456789" if c.isdigit() else _LETTERS if c.islower()
                     else _LETTERS.upper() if c.isupper() else c for c in local]
        return f"{_spread(alphabets, local, permute, 'email' + domain.lower(), back)}@{domain}"
    if kind == "secret":
        digits = "0123456789abcdef" if text == text.lower() else "0123456789ABCDEF"
        return _spread([digits] * len(text), text, permute, kind, back)
    if kind == "ip":
        octets = [int(x) for x in text.split(".")]
        if max(octets) > 255:
            return text
        number = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, kind, back)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "date":
        return _date(text, permute, back)
    if kind == "phone":
        code = re.match(r"\+(\d{1,3})(?=[ .(-])", text)
        return _digits(text, permute, kind, back, len(code[1]) if code else 0)
    return _digits(text, permute, kind, back)


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(id, text, n_replaced)``: whole texts with personal data replaced.

    Covers e-mail addresses (the domain stays), hexadecimal secrets, IPv4 addresses,
    dates, phone numbers (the country code stays), US social security numbers, and
    card or account numbers of 13 to 19 digits.  A null text stays null with count 0;
    texts without such values are returned unchanged.  One row per input row.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(key)
        for batch in batches:
            column = batch.column(1)
            counts, changed = np.zeros(len(column), np.int32), np.zeros(len(column), bool)
            new: list[str] = []
            for first, texts in slices(column):
                # Every kind of value has a digit or an at sign; most texts have neither.
                # Digits of other scripts are not ASCII.
                marked = ((texts.data >= 48) & (texts.data <= 57)) | (texts.data == 64) | (texts.data >= 128)
                at = np.flatnonzero(marked)
                for row in np.unique(np.searchsorted(texts.offsets, at, "right") - 1).tolist():
                    found = 0

                    def swap(match: re.Match) -> str:
                        nonlocal found
                        value = pseudonym(match.lastgroup, match[0], permute)
                        found += value != match[0]
                        return value

                    text = texts.data[texts.offsets[row]:texts.offsets[row + 1]].tobytes().decode()
                    if _MARK.search(text):
                        text = PATTERN.sub(swap, text)
                    if found:
                        new.append(text)
                        counts[first + row], changed[first + row] = found, True
            out = pc.replace_with_mask(column, pa.array(changed), pa.array(new, column.type))
            yield pa.RecordBatch.from_arrays([batch.column(0), out, pa.array(counts)],
                                             names=[id_col, text_col, "n_replaced"])

    return rows.mapInArrow(run, f"{id_col} {id_type}, {text_col} string, n_replaced int")
