"""Personal data replaced by format-preserving pseudonyms.

Card numbers, bank accounts, social security and phone numbers, IP addresses
and dates are recognised by their format, validated, and permuted under a key
within the valid values of that format.  Equal values get equal pseudonyms in
every document, so records stay linked, and the key reverses nothing by itself
without the permutation.  E-mail addresses and the values of credentials
(``password=...``) are permuted letter for letter and digit for digit.
Dates are found in figures and with English month names; both writings of a day get the same new day.

Defined results for odd input: a null text stays null and has no findings;
invalid look-alikes (a card number with a wrong check digit, 31 February) are
left as they are; repeated rows change alike; all other columns are returned as
they came.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import MONTH_NAMES
from shelfmark.llm.feistel import Permuter

FIRST_DAY = dt.date(1900, 1, 1).toordinal()
DAYS = dt.date(2100, 1, 1).toordinal() - FIRST_DAY

MONTH = "(?:Sept|" + "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES) + ")"
ORDINAL = "(?:st|nd|rd|th)?"

FORMATS: dict[str, str] = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "credential": r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)[A-Za-z0-9+/_-]{6,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    # Public, private and link-local addresses all start with a group of four digits.
    "ipv6": r"(?<![\w:.])[0-9A-Fa-f]{4}:(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{0,4}(?![\w:])",
    "written_date": rf"(?<![\w/.-])(?:\d{{1,2}}{ORDINAL}(?: of)? {MONTH}\.?,?|{MONTH}\.? \d{{1,2}}{ORDINAL},?) \d{{4}}(?![\w-])",
    "date": r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[/.]\d{1,2}[/.]\d{4})(?![\d/-]|\.\d)",
    "ssn": r"(?<![\d-])(?:\d{3}-\d{2}-\d{4}|(?<!\d )\d{3} \d{2} \d{4}(?! \d))(?![\d-])",
    "phone": r"(?<![\d\w])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![\d\w])\+\d(?:[ .-]?\d){7,13}(?!\d)",
}
FINDER = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in FORMATS.items() if kind != "phone"))
PHONE = re.compile(f"(?P<phone>{FORMATS['phone']})")
#: Groups of digits with 13 digits or more in all, in which card numbers are looked for.
DIGIT_RUN = re.compile(r"(?<!\d)\d(?:[ -]?\d){12,}(?!\d)")
#: Card numbers as they are usually written: in one piece, in fours, or as 4-6-5 and 4-6-4.
CARD_FORM = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}")
#: Stretches of more groups are lists of small numbers, unless they are all there is.
CARD_GROUPS = 5
#: A line without any of these holds nothing to replace.
HINT = re.compile(r"[0-9@]|(?i:passw|passwd|pwd|secret|token|key)")
#: Start and end of a part of a text, what replaces it, and how many values that are.
Found = tuple[int, int, str, int]


def luhn_digit(body: str) -> int:
    """The check digit that follows ``body`` in a card number."""
    total = 0
    for i, c in enumerate(reversed(body)):
        d = int(c) * (2 if i % 2 == 0 else 1)
        total += d - 9 if d > 9 else d
    return -total % 10


def iban_remainder(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in pattern)


def card(found: str, p: Permuter) -> str:
    body = re.sub(r"\D", "", found)[:-1]
    new = str(p.number(int(body), 10 ** len(body), f"card{len(body)}")).zfill(len(body))
    return refill(found, new + str(luhn_digit(new)))


def card_stretches(run: str) -> list[tuple[int, int]]:
    """Where ``run`` holds 13 to 19 digits with a valid check digit, from group border to group border."""
    groups = [g.span() for g in re.finditer(r"\d+", run)]
    spans = {(0, len(run))} if len(run) < 38 else set()
    for i, (start, _) in enumerate(groups):
        spans.update((start, end) for _, end in groups[i:i + CARD_GROUPS])
    found = []
    for start, end in sorted(spans):
        digits = re.sub(r"\D", "", run[start:end])
        if 13 <= len(digits) <= 19 and luhn_digit(digits[:-1]) == int(digits[-1]):
            found.append((start, end))
    return found


def find_cards(text: str, p: Permuter, usual: bool) -> Iterator[Found]:
    """Card numbers in their usual form, or in any.

    Neighbouring numbers can make a valid stretch by chance.  Of stretches that
    overlap, the longest is replaced as a card number; the digits that only the
    others cover change too, so no part of a card number stays.
    """
    for m in DIGIT_RUN.finditer(text):
        run = m[0]
        stretches = [(a, b) for a, b in card_stretches(run) if not usual or CARD_FORM.fullmatch(run, a, b)]
        taken, heads, chosen, covered = bytearray(len(run)), bytearray(len(run)), [], []
        for a, b in sorted(stretches, key=lambda s: (s[0] - s[1], s)):
            heads[a] |= not any(taken[a:b])
            (covered if any(taken[a:b]) else chosen).append((a, b))
            taken[a:b] = b"\1" * (b - a)
        new = list(run)
        for a, b in covered + chosen:
            new[a:b] = card(run[a:b], p)
        for part in re.finditer(b"\1+", taken):
            a, b = part.span()
            yield m.start() + a, m.start() + b, "".join(new[a:b]), sum(heads[a:b])


def iban(found: str, p: Permuter) -> str | None:
    plain = found.replace(" ", "")
    if not 15 <= len(plain) <= 34 or iban_remainder(plain) != 1:
        return None
    account = p.text(plain[4:], "iban" + plain[:2])
    check = 98 - iban_remainder(plain[:2] + "00" + account)
    new = iter(f"{plain[:2]}{check:02d}{account}")
    return "".join(c if c == " " else next(new) for c in found)


def ip(found: str, p: Permuter) -> str | None:
    parts = [int(x) for x in found.split(".")]
    if max(parts) > 255:
        return None
    number = p.number(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip")
    return ".".join(str(x) for x in number.to_bytes(4, "big"))


def ipv6(found: str, p: Permuter) -> str | None:
    """The first group, which tells the kind of address, stays."""
    try:
        head, rest = divmod(int(ipaddress.IPv6Address(found)), 1 << 112)
    except ValueError:
        return None
    return str(ipaddress.IPv6Address((head << 112) + p.number(rest, 1 << 112, "ipv6")))


def other_day(year: int, month: int, day: int, p: Permuter) -> dt.date | None:
    """The day that replaces a day from 1900 to 2099; ValueError if there is no such day."""
    number = dt.date(year, month, day).toordinal() - FIRST_DAY
    return dt.date.fromordinal(FIRST_DAY + p.number(number, DAYS, "date")) if 0 <= number < DAYS else None


def written_date(found: str, p: Permuter) -> str | None:
    """Dates with the month's name, in the order, abbreviation and ordinals of the original."""
    name = re.search("[A-Z][a-z]+", found)[0]
    day, year = sorted((int(x) for x in re.findall(r"\d+", found)))
    try:
        new = other_day(year, [m[:3] for m in MONTH_NAMES].index(name[:3]) + 1, day, p)
    except ValueError:
        return None
    if new is None:
        return None
    month = MONTH_NAMES[new.month - 1]
    ending = "th" if new.day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(new.day % 10, "th")
    out = re.sub(r"\d{4}$", str(new.year), found.replace(name, month if name in MONTH_NAMES else month[:3]))
    return re.sub(r"\b\d{1,2}(st|nd|rd|th)?\b", lambda m: f"{new.day}{ending if m[1] else ''}", out, count=1)


def date(found: str, p: Permuter) -> str | None:
    """Year-first dates, or day first; month first where only that is valid."""
    numbers = [int(x) for x in re.split(r"[-/.]", found)]
    orders = ("ymd",) if "-" in found else ("dmy", "mdy")
    for order in orders:
        at = dict(zip(order, numbers))
        try:
            new = other_day(at["y"], at["m"], at["d"], p)
        except ValueError:
            continue
        if new is None:
            return None
        sign = re.search(r"[-/.]", found)[0]
        named = {"y": f"{new.year:04d}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}
        return sign.join(named[x] for x in order)
    return None


def ssn(found: str, p: Permuter) -> str | None:
    """Areas 001 to 899 without 666, groups and serials above 0."""
    area, group, serial = (int(x) for x in re.split("[ -]", found))
    if not 1 <= area <= 899 or area == 666 or not group or not serial:
        return None
    value = ((area - (area > 666) - 1) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(p.number(value, 898 * 99 * 9999, "ssn"), 9999)
    area, group = divmod(rest, 99)
    return refill(found, f"{area + 1 + (area + 1 >= 666):03d}{group + 1:02d}{serial + 1:04d}")


def phone(found: str, p: Permuter) -> str:
    """Ten national digits change, valid area codes (from 2) among themselves; other numbers keep their country digit."""
    digits = re.sub(r"\D", "", found)
    national = digits[1:] if len(digits) == 11 and digits[0] == "1" else digits
    if len(national) == 10 and (len(digits) == 10 or digits[0] == "1"):
        first, end, kind = (0, 2, "phone01") if national[0] in "01" else (2, 10, "phone")
        low = first * 10 ** 9
        new = low + p.number(int(national) - low, end * 10 ** 9 - low, kind)
        return refill(found, digits[:len(digits) - 10] + f"{new:010d}")
    body = digits[2:]
    return refill(found, digits[:2] + str(p.number(int(body), 10 ** len(body), "intl")).zfill(len(body)))


def email(found: str, p: Permuter) -> str:
    """The name and the domain's labels change, the last label stays."""
    name, _, domain = found.partition("@")
    labels, _, last = domain.rpartition(".")
    return f"{p.text(name.lower(), 'name')}@{p.text(labels.lower(), 'host')}.{last}"


def credential(found: str, p: Permuter) -> str:
    value = re.search(r"[A-Za-z0-9+/_-]+$", found)
    return found[:value.start()] + p.text(value[0], "credential")


REPLACE: dict[str, Callable[[str, Permuter], str | None]] = {
    "email": email, "credential": credential, "iban": iban, "ip": ip, "ipv6": ipv6,
    "written_date": written_date, "date": date, "ssn": ssn,
    "phone": phone,
}


def find_formats(text: str, p: Permuter, finder: re.Pattern) -> Iterator[Found]:
    for m in finder.finditer(text):
        new = REPLACE[m.lastgroup](m[0], p)
        if new is not None:
            yield m.start(), m.end(), new, 1


#: Each search sees only what the ones before it left, so that none takes a part of another's value.
SEARCHES: list[Callable[[str, Permuter], Iterator[Found]]] = [
    lambda text, p: find_formats(text, p, FINDER),
    lambda text, p: find_cards(text, p, usual=True),
    lambda text, p: find_formats(text, p, PHONE),
    lambda text, p: find_cards(text, p, usual=False),
]


def change_line(line: str, p: Permuter, search: int = 0) -> tuple[str, int]:
    """One line after the searches from number ``search`` on."""
    if search == len(SEARCHES) or not line:
        return line, 0
    out, count, at = [], 0, 0
    for start, end, new, values in SEARCHES[search](line, p):
        rest, found = change_line(line[at:start], p, search + 1)
        out += [rest, new]
        count += found + values
        at = end
    rest, found = change_line(line[at:], p, search + 1)
    return "".join(out) + rest, count + found


def pseudonymise(text: str, p: Permuter) -> tuple[str, int]:
    """The text with pseudonyms, and how many values it replaced."""
    lines = [change_line(x, p) if HINT.search(x) else (x, 0) for x in text.split("\n")]
    return "\n".join(x for x, _ in lines), sum(n for _, n in lines)


def pseudonymise_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """All columns of ``docs``, ``text`` with pseudonyms, and ``n_pseudonyms``, which replaces one of that name.

    Equal keys give equal pseudonyms in every run.
    """
    @F.pandas_udf("text string, found long")
    def change(texts: pd.Series) -> pd.DataFrame:
        p = Permuter(key)
        pairs = [(None, 0) if t is None else pseudonymise(t, p) for t in texts]
        return pd.DataFrame(pairs, columns=["text", "found"])

    kept = [F.col("_new.text").alias(c) if c == "text" else F.col(f"_doc.`{c}`")
            for c in docs.columns if c != "n_pseudonyms"]
    return (docs.select(F.struct("*").alias("_doc"), change("text").alias("_new"))
            .select(*kept, F.col("_new.found").alias("n_pseudonyms")))
