"""Replace personal data by pseudonyms of the same format, with column functions only.

E-mail addresses, phone numbers, card numbers, IPv4 addresses and dates are found
by pattern and validated (card numbers by their check digit, addresses by their
range, dates by the calendar).  Each value is split in two halves that take turns
in shifting each other by keyed hashes: a Feistel network, hence a permutation of
all values of that format.  Letters stay letters, digits stay digits, check digits
are right again, and equal values get equal pseudonyms in every document.

A pattern alone cannot tell where a card number ends if other numbers stand beside
it.  So whatever has the shape of one is checked first, at every place, and only
numbers with a right check digit are searched for with the other patterns.

Defined results: a null text stays null.  What fails validation stays as it is.
Dates from 1900-01-01 to 2079-06-05 stay within these years, and all others of the
years 1 to 9999 outside them.  Digits in unusual groups are a card
number if they stand alone and hold no other value.  Of overlapping card numbers
the first counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tried in this order at every place, card numbers before phone numbers.  Quantifiers are possessive where a text
#: could otherwise be scanned again and again.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IPV4 = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9/-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9/-])"
SIXTEEN = r"[0-9]{4}(?:[ -][0-9]{4}){3}"
CARD = "|".join(
    (r"[0-9]{13,19}", SIXTEEN)
    + tuple("[ -]".join(f"[0-9]{{{n}}}" for n in sizes) for sizes in ((4, 6, 5), (4, 6, 4), (4, 5, 6), (4, 4, 5), (4, 3, 3, 3), (6, 13), (8, 8)))
)
#: Shapes of card numbers, the first to be preferred where several fit at one place.
CARDS = (SIXTEEN + r"[ -][0-9]{3}(?![ ./-]?[0-9])", CARD, SIXTEEN + r"[ -][0-9]{3}")
CARD_ALONE = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])"
LOCAL_PHONE = r"(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
#: The last groups of a number must not be the start of the next value.
PHONE = (
    rf"(?<![0-9+])(?:\+[0-9]{{1,3}}[ .-]?)?{LOCAL_PHONE}"
    r"|(?<![0-9+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2}"
    rf"(?:[ .-]?(?!{IPV4}|{DATE}|{LOCAL_PHONE}|(?:{CARD})(?![0-9]))[0-9]{{2,4}}){{1,2}}(?![0-9])"
)

ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
FIRST_DAY, DAYS = "1900-01-01", 65_536
#: Days from year 1 to FIRST_DAY; all days up to year 9999 but DAYS are 557 * 6439.
EARLIER, OTHER_HIGH, OTHER_LOW = 693_595, 557, 6_439
ROUNDS = 4


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Digit sum of card numbers: every second digit counts double, from the right."""
    places = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(
            i % 2 == doubled, F.expr("0") + d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
        ).otherwise(d.cast("int")),
    )
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return _luhn_sum(_digits(value), 1) % 10 == 0


def _pattern(text: Column) -> Column:
    """Pattern of all values in a text, with its valid card numbers spelled out."""

    def either(cards: Column) -> Column:
        spelled = F.concat(F.lit("|(?<![0-9])(?:"), F.array_join(cards, "|"), F.lit(")(?![0-9])"))
        return F.when(F.size(cards) > 0, spelled).otherwise("")

    shaped = [F.regexp_extract_all(text, F.lit(f"(?<![0-9])(?=({shape})(?![0-9]))"), F.lit(1)) for shape in CARDS]
    cards = F.filter(F.array_distinct(F.concat(*shaped)), _is_card)
    others = F.lit("|".join((IPV4, DATE, PHONE)))
    alone = F.filter(
        F.array_distinct(F.regexp_extract_all(text, F.lit(CARD_ALONE), F.lit(0))),
        lambda run: _is_card(run) & ~F.regexp_like(run, others) & ~F.exists(cards, lambda card: F.contains(run, card)),
    )
    spelled = F.concat(F.lit("|".join((EMAIL, IPV4, DATE))), either(cards), F.lit(f"|{PHONE}"), either(alone))
    return F.when(text.rlike("[0-9](?:[ -]?[0-9]){12}"), spelled).otherwise("|".join((EMAIL, IPV4, DATE, PHONE)))


def _day(value: Column) -> Column:
    """Days since FIRST_DAY; slashed dates are read month first, else day first."""
    read = F.coalesce(
        *[F.try_to_timestamp(value, F.lit(f)).cast("date") for f in ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")]
    )
    return F.date_diff(read, F.to_date(F.lit(FIRST_DAY))).cast("long")


def _kind(value: Column) -> Column:
    octets = F.split(value, r"\.")
    day = _day(value)
    return (
        F.when(value.contains("@"), "email")
        .when(
            value.rlike(r"^[0-9]+(\.[0-9]+){3}$") & F.forall(octets, lambda o: F.expr("true") & (o.cast("int") < 256)),
            "ipv4",
        )
        .when(value.rlike(f"^(?:{DATE})$"), F.when(day >= -EARLIER, "date"))
        .when(value.rlike("^[0-9](?:[ -]?[0-9]){12,18}$"), F.when(_is_card(value), "card"))
        .when(value.rlike(f"^(?:{PHONE})$"), "phone")
    )


def _split(found: Column) -> Column:
    """Take a value apart: what stays (head, tail) and what is permuted (two halves, as text or as numbers)."""
    value, kind = found["value"], found["kind"]
    head = F.when(kind == "phone", F.regexp_extract(value, r"^\+[0-9]{1,3}[ .-]?(?=[(0-9])", 0)).otherwise("")
    tail = F.when(kind == "email", F.regexp_extract(value, "@.*$", 0)).otherwise("")
    cut = F.when(kind == "card", 1).otherwise(F.length(tail))
    body = F.substr(value, F.length(head) + 1, F.length(value) - F.length(head) - cut)
    half = F.floor(F.length(body) / 2).cast("int")
    octet = F.transform(F.split(value, r"\."), lambda o: F.when(kind == "ipv4", o.cast("long")))
    day = F.when(kind == "date", _day(value))
    usual = (kind == "date") & (day >= 0) & (day < DAYS)
    low = F.when((kind == "date") & ~usual, OTHER_LOW).otherwise(256)
    place = F.when(usual, day).when(day < 0, day + EARLIER).otherwise(day + EARLIER - DAYS)
    return F.struct(
        value.alias("value"),
        kind.alias("kind"),
        head.alias("head"),
        tail.alias("tail"),
        F.substr(body, F.lit(1), half).alias("a"),
        F.substr(body, half + 1, F.length(body)).alias("b"),
        F.when(kind == "ipv4", F.get(octet, F.lit(0)) * 256 + F.get(octet, F.lit(1)))
        .otherwise(F.floor(place / low))
        .alias("m"),
        F.when(kind == "ipv4", F.get(octet, F.lit(2)) * 256 + F.get(octet, F.lit(3))).otherwise(place % low).alias("n"),
        F.when(kind == "ipv4", 65_536).when(low == 256, 256).otherwise(OTHER_HIGH).cast("long").alias("m_range"),
        F.when(kind == "ipv4", 65_536).otherwise(low).cast("long").alias("n_range"),
    )


def _shifted(text: Column, by: Column, secret: str, turn: int) -> Column:
    """Shift every letter and digit within its alphabet, by a keyed hash of the other half."""
    stream = F.sha2(F.concat(F.lit(f"{secret}/{turn}/"), by), 256)

    def shift(char: Column, i: Column) -> Column:
        step = F.conv(F.substr(stream, i % 60 + 1, F.lit(4)), 16, 10).cast("int")
        moved = char
        for alphabet in ALPHABETS:
            place = F.instr(F.lit(alphabet), char)
            to = F.substr(F.lit(alphabet), (place - 1 + step) % len(alphabet) + 1, F.lit(1))
            moved = F.when((char != "") & (place > 0), to).otherwise(moved)
        return moved

    return F.array_join(F.transform(F.split(text, ""), shift), "")


def _turn(secret: str, turn: int) -> Callable[[Column], Column]:
    """One round: the second half moves by a hash of the first, then the two change places."""

    def turned(part: Column) -> Column:
        step = F.pmod(F.xxhash64(F.lit(f"{secret}/{turn}"), part["m"]), part["n_range"])
        moved = F.pmod(part["n"] + step, part["n_range"])
        kept = [part[c].alias(c) for c in ("value", "kind", "head", "tail")]
        return F.struct(
            *kept,
            _shifted(part["b"], part["a"], secret, turn).alias("a"),
            part["a"].alias("b"),
            moved.alias("m"),
            part["m"].alias("n"),
            part["n_range"].alias("m_range"),
            part["m_range"].alias("n_range"),
        )

    return turned


def _joined(part: Column) -> Column:
    """Put a permuted value together again in its own format."""
    value, kind, m, n = part["value"], part["kind"], part["m"], part["n"]
    body = F.concat(part["a"], part["b"])
    check = (10 - _luhn_sum(_digits(body), 0) % 10) % 10
    place = m * part["n_range"] + n
    days = F.when(part["n_range"] == 256, place).when(place < EARLIER, place - EARLIER).otherwise(place - EARLIER + DAYS)
    day = F.date_add(F.to_date(F.lit(FIRST_DAY)), days.cast("int"))
    month_first = F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).isNotNull()
    return (
        F.when(kind == "card", F.concat(body, check.cast("string")))
        .when(kind == "ipv4", F.concat_ws(".", F.floor(m / 256), m % 256, F.floor(n / 256), n % 256))
        .when(
            kind == "date",
            F.when(value.contains("-"), F.date_format(day, "yyyy-MM-dd"))
            .when(month_first, F.date_format(day, "MM/dd/yyyy"))
            .otherwise(F.date_format(day, "dd/MM/yyyy")),
        )
        .when(kind.isNotNull(), F.concat(part["head"], body, part["tail"]))
        .otherwise(value)
    )


def _changed(text: Column, pattern: Column, secret: str) -> Column:
    found = F.transform(
        F.regexp_extract_all(text, pattern, F.lit(0)), lambda v: F.struct(v.alias("value"), _kind(v).alias("kind"))
    )
    parts = F.transform(found, _split)
    for turn in range(ROUNDS):
        parts = F.transform(parts, _turn(secret, turn))
    replaced = F.transform(parts, lambda p: F.struct(_joined(p).alias("text"), p["kind"].alias("kind")))
    between = F.split(text, pattern, -1)
    joined = F.transform(
        F.arrays_zip(between.alias("gap"), replaced.alias("new")),
        lambda p: F.concat(p["gap"], F.coalesce(p["new"]["text"], F.lit(""))),
    )
    return F.struct(
        F.array_join(joined, "").alias("text"),
        F.filter(F.transform(replaced, lambda p: p["kind"]), lambda k: k.isNotNull()).alias("kinds"),
    )


def pseudonymised(text: Column, secret: str) -> Column:
    """struct(text, kinds): the text with pseudonyms, and the kind of every value replaced.

    ``secret`` is the key: the same one links equal values across runs.
    """
    changed = F.get(F.transform(F.array(_pattern(text)), lambda pattern: _changed(text, pattern, secret)), F.lit(0))
    untouched = F.struct(text.alias("text"), F.array().cast("array<string>").alias("kinds"))
    return F.when(text.rlike("[0-9@]"), changed).otherwise(untouched)
