"""Format-preserving pseudonyms for personal numbers, dates, addresses and keys.

Each value is permuted by a keyed Feistel network over its own alphabet and
length, so it keeps its format (a card number still passes its check digit, a
date is still a date) and equal values stay equal in all documents, however
they are punctuated.  Without the key the change can't be undone.  A result
outside the format is permuted again until it fits; as the network is a
permutation, different values stay different.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_SETTING = "spark.wayfarer.pseudonym.key"
ROUNDS = 8
DIGITS, HEX, NAME = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789"
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049

#: What may stand at a digit, a plus or an opening bracket.  Digits are ASCII ones here: others stay as they are.
NUMBER = re.compile(r"""
    (?P<ip>(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9]))
  | (?P<date>(?<![0-9/.-])(?:[0-9]{4}-[0-9][0-9]?-[0-9][0-9]?|[0-9][0-9]?[/.-][0-9][0-9]?[/.-][0-9]{4})(?![0-9/-]))
  | (?P<ssn>(?<![0-9-])[0-9]{3}-[0-9][0-9]-[0-9]{4}(?![0-9-]))
  | (?P<phone>(?<![\w(+.-])(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])
      |(?<!\w)\+(?!1\b)[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,5}\)?){2,5}(?![0-9]))
""", re.VERBOSE)
#: 13 to 19 digits, maybe in groups, that may stand between other numbers; and the groups that cards have printed on them.
CARD = re.compile(r"(?<![0-9.])(?<![^0-9]-)(?<!\A-)[0-9](?:[ -]?[0-9]){12,18}")
CARD_END = re.compile(r"(?<=[0-9])(?![0-9]|-(?![0-9]))")
PRINTED = re.compile(r"(?:[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))(?![0-9]|-(?![0-9]))")
START, DIGIT_RUN = re.compile(r"[+(0-9]"), re.compile(r"[+(]|[0-9]+")
SECRET, LETTERS_BEFORE = re.compile(r"(?<![0-9A-Za-z])[0-9a-f]{32,}(?![0-9A-Za-z])"), re.compile(r"[a-f]*\Z")
NAME_BEFORE, HOST = re.compile(r"[\w.+-]{1,64}\Z"), re.compile(r"@[\w-]+(?:\.[\w-]+)+")


def _is_card(text: str) -> bool:
    digits = "".join(c for c in text if c in DIGITS)
    return len(digits) > 12 and len(set(digits)) > 1 and digits[-1] == _check_digit(digits[:-1])


def _checked_ends(text: str, start: int, stop: int) -> list[int]:
    """Where 13 or more digits from ``start`` on end with a right check digit,
    the longest first.  Both sums, with the last digit doubled or not, run on
    from digit to digit."""
    ends, plain, doubled, n = [], 0, 0, 0
    for i in range(start, stop):
        if text[i] in DIGITS:
            d, n = int(text[i]), n + 1
            plain, doubled = d + doubled, 2 * d - 9 * (d > 4) + plain
            if n > 12 and plain % 10 == 0 and len(set(text[start:i + 1]) & set(DIGITS)) > 1:
                ends.append(i + 1)
    return ends[::-1]


def _card_end(text: str, start: int) -> int:
    """Where the card number that begins at ``start`` ends; 0 if none does.

    Other numbers may stand beside a card: its security code, its expiry date,
    a list number.  So every part of the digits that ends at a separator is
    tried, printed groups first and then the longest; a part in other groups
    gives way to a card in printed groups that begins inside it."""
    around = CARD.match(text, start)
    if not around:
        return 0
    printed = PRINTED.match(text, start)
    if printed and _is_card(printed[0]):
        return printed.end()
    for end in _checked_ends(text, start, around.end()):
        if CARD_END.match(text, end):
            inner = (PRINTED.match(text, i) for i in range(start + 1, end) if text[i - 1] in " -")
            return 0 if any(m and _is_card(m[0]) for m in inner) else end
    return 0


def personal_values(text: str):
    """(start, end, kind) of what looks like a personal value, in order.  The
    detailed patterns run only where an at sign or a digit is."""
    at = text.find("@")
    emails = []
    while at >= 0:
        name, host = NAME_BEFORE.search(text[max(0, at - 64):at]), HOST.match(text, at)
        if name and host:
            emails.append((at - len(name[0]), host.end(), "email"))
        at = text.find("@", at + 1)
    emails.append((len(text) + 1, 0, ""))
    here, mail = 0, iter(emails)
    start, end, kind = next(mail)
    while spot := START.search(text, here):
        while start <= spot.start():
            yield start, end, kind
            here = max(here, end)
            start, end, kind = next(mail)
        if spot.start() < here:
            continue
        first = spot.start() - len(LETTERS_BEFORE.search(text[max(0, spot.start() - 32):spot.start()])[0])
        found = SECRET.match(text, max(first, here)) or NUMBER.match(text, spot.start())
        value = (found.start(), found.end(), found.lastgroup or "secret") if found else (spot.start(), _card_end(text, spot.start()), "card")
        if 0 < value[1] <= start:
            yield value
        here = value[1] or DIGIT_RUN.match(text, spot.start()).end()
    while kind:
        yield start, end, kind
        start, end, kind = next(mail)


def permute(value: str, alphabet: str, key: bytes, fits=None) -> str:
    """The keyed permutation of the strings of ``value``'s length, walked on
    until ``fits`` holds, as it must for ``value`` itself."""
    radix, n = len(alphabet), len(value)
    left, right = n // 2, n - n // 2
    number = 0
    for c in value:
        number = number * radix + alphabet.index(c)
    while True:
        a, b = divmod(number, radix ** right)
        for r in range(ROUNDS):
            said = hashlib.blake2b(f"{radix}.{n}.{r}.{b if r % 2 == 0 else a}".encode(), key=key, digest_size=32).digest()
            pad = int.from_bytes(said, "big")
            if r % 2 == 0:
                a = (a + pad) % radix ** left
            else:
                b = (b + pad) % radix ** right
        number = a * radix ** right + b
        digits, rest = [], number
        for _ in range(n):
            rest, d = divmod(rest, radix)
            digits.append(alphabet[d])
        out = "".join(reversed(digits))
        if fits is None or fits(out):
            return out


def _check_digit(body: str) -> str:
    """The last digit that makes a card number pass the Luhn test."""
    doubled = [int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(body))]
    return str(-sum(doubled) % 10)


def _refill(shape: str, values: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(values)
    return "".join(next(new) if c in DIGITS else c for c in shape)


def _date(text: str, key: bytes) -> str | None:
    parts = re.findall(r"\d+", text)
    year_first = len(parts[0]) == 4
    orders = ((0, 1, 2),) if year_first else ((2, 1, 0), (2, 0, 1))
    for order in orders:
        try:
            day = datetime.date(*(int(parts[i]) for i in order)).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < DAYS:
            return None
        new = datetime.date.fromordinal(FIRST_DAY + int(permute(f"{day:05}", DIGITS, key, lambda x: int(x) < DAYS)))
        values = dict(zip(order, (new.year, new.month, new.day)))
        bare = any(len(p) == 1 for p in parts)
        each = iter(f"{values[i]:0{4 if i == order[0] else 1 if bare else 2}}" for i in range(3))
        return re.sub(r"\d+", lambda _: next(each), text)
    return None


def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The stand-in for one value, or None where it is not a valid one."""
    digits = "".join(c for c in text if c in DIGITS)
    if kind == "email":
        name, host = text.split("@", 1)
        kept = "".join(c for c in name.lower() if c in NAME)
        new = iter(permute(kept, NAME, key)) if kept else iter(())
        return "".join(next(new) if c.lower() in NAME else c for c in name) + "@" + host
    if kind == "secret":
        return permute(text, HEX, key)
    if kind == "ip":
        parts = text.split(".")
        if any(int(p) > 255 for p in parts):
            return None
        new = permute("".join(f"{int(p):02x}" for p in parts), HEX, key)
        return ".".join(str(int(new[i:i + 2], 16)) for i in range(0, 8, 2))
    if kind == "date":
        return _date(text, key)
    if kind == "ssn":
        real = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
        return _refill(text, permute(digits, DIGITS, key, real)) if real(digits) else None
    if kind == "phone":
        if text[0] == "+" and digits[0] != "1":
            return _refill(text, digits[:2] + permute(digits[2:], DIGITS, key)) if 8 <= len(digits) <= 15 else None
        country, own = digits[:-10], digits[-10:]
        return _refill(text, country + permute(own, DIGITS, key, lambda d: (d[0] > "1", d[3] > "1") == (own[0] > "1", own[3] > "1")))
    if not _is_card(text):
        return None
    body = digits[0] + permute(digits[1:-1], DIGITS, key)
    return _refill(text, body + _check_digit(body))


def _replacer(key: bytes):
    def run(batches):
        stand_in = lru_cache(1 << 16)(lambda kind, text: pseudonym(kind, text, key))
        for batch in batches:
            texts, counts = [], []
            for text in batch.column("text").to_pylist():
                parts, done, n = [], 0, 0
                for start, end, kind in personal_values(text or ""):
                    if new := stand_in(kind, text[start:end]):
                        parts += text[done:start], new
                        done, n = end, n + 1
                texts.append("".join(parts) + text[done:] if n else text)
                counts.append(n)
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", pa.array(texts, pa.string()))
            last = len(batch.schema.names) - 1
            yield batch.set_column(last, batch.schema.names[last], pa.array(counts, pa.int64()))
    return run


def pseudonymised(docs: DataFrame, key: bytes | None = None, count: str = "n_replaced") -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced, and the number
    replaced in a last column named ``count``, in place of any that has this name.

    Found are e-mail addresses, card numbers with a right check digit, phone
    and social security numbers, IP addresses, dates that exist, and hex keys
    of 32 or more digits.  The key (up to 64 bytes) is the argument, or the
    session's KEY_SETTING; with neither, a new random one is drawn, and values
    are linked within this call alone.  Null texts stay null, all other columns
    and repeated rows stay as they are.
    """
    set_key = docs.sparkSession.conf.get(KEY_SETTING, None)
    key = key or (set_key.encode() if set_key else secrets.token_bytes(32))
    rows = docs.drop(count).withColumn(count, F.lit(0).cast("long"))
    return rows.mapInArrow(_replacer(key), rows.schema)
