"""Format-preserving pseudonyms for personal data in texts.

Payment cards, phone numbers, e-mail addresses, IP addresses, social security
numbers, account numbers, dates and secret tokens are found by pattern, checked
where their kind has a check (Luhn, mod 97, octet range, calendar), and replaced
by another value of the same format. The replacement is a keyed Feistel
permutation, so a value gets the same pseudonym in every document and two
values of a kind never share one, while the text keeps its layout. Only IP
addresses can change in length.

A Feistel round adds a keyed digest of one half to the other half, character by
character within the character's own class. Everything is built-in column
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Characters of an account number by country, so that none takes in a word behind it.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
# Digits after the calling code, for countries where (nearly) all numbers have the same.
PHONE_LENGTHS = {8: "45 47 65 852", 9: "27 31 33 34 40 41 48 56 61 351 380 420", 10: "1 7 30 44 52 57 58 90 91"}


def _account_pattern() -> str:
    def body(length: int) -> str:
        groups, rest = divmod(length - 4, 4)
        return rf"\d{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")

    kinds = "|".join(f"(?:{countries.replace(' ', '|')}){body(length)}" for length, countries in ACCOUNT_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}\d{{2}})(?:{kinds})(?![A-Za-z0-9])"


def _phone_pattern() -> str:
    """Numbers of a known length; others end with the group that makes ten digits, or
    with one more pair after a pair; shorter ones take what there is."""
    end = r"(?![.-]?\d)"
    known = "|".join(
        rf"(?:{codes.replace(' ', '|')})(?:[ .-]?\(0\))?(?:\)?[ .-]?\(?\d){{{length}}}" for length, codes in PHONE_LENGTHS.items()
    )
    start, group = r"\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})", r"(?:[ .-]?\d{2,4})"
    # Written out, since a look-behind takes no repeated group.
    ten_digits = r"\d[ .()-]{0,2}" * 9 + r"\d"
    ten = rf"{start}{group}{{1,4}}?(?<={ten_digits}){end}(?:(?<=[ .-]\d\d) \d\d{end})?"
    abroad = rf"\+(?:(?:{known}){end}|{ten}|{start}{group}{{2,4}}(?!\d))"
    return rf"(?<![\d+])(?:{abroad}|(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[.-]\d{{4}}{end})"


EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}"
ACCOUNT = _account_pattern()
SECRET = r"(?<![A-Za-z0-9])(?=[A-Fa-f]*\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
# First code point and number of lower-case letters or characters that follow one another:
# Latin-1, Greek, Cyrillic, Hebrew, Arabic, Devanagari, Thai, kana, Chinese, Hangul.
SCRIPTS = (
    (0xE0, 23), (0xF8, 8), (0x3B1, 25), (0x430, 32), (0x5D0, 27), (0x641, 10), (0x628, 19), (0x905, 53), (0xE01, 46),
    (0x3041, 86), (0x30A1, 90), (0x4E00, 20992), (0xAC00, 11172),
)
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}|\d{2}-\d{2}-\d{4})(?![./-]?\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)"
PHONE = _phone_pattern()
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})(?!\d)"
KINDS = (EMAIL, ACCOUNT, SECRET, ADDRESS, DATE, SOCIAL, PHONE, CARD)
ANY = "|".join(f"(?:{kind})" for kind in KINDS)

# Days from 1900-01-01 to 2099-12-31: 73,049 = 17 * 4,297, so a day is a pair of
# digits in these two bases and a round permutes one of them.
FIRST_DAY, DAY_BASES = "1900-01-01", (17, 4297)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every personal value in ``text_col`` replaced by its pseudonym.

    All other columns and rows stay as they are, whatever their names; null and
    empty texts stay null and empty. Numbers that fail their kind's check (a card
    without a valid check digit, an octet over 255, 31 February) are no personal
    data and stay. ``key`` selects the permutation: keep it secret, and the same
    for all corpora whose values should stay linked.
    """
    text = F.col(f"`{text_col}`")
    # No kind spans lines, and every kind holds a digit or an at sign, which few lines do.
    lines = F.transform(
        F.split(text, "\n", -1),
        lambda line: F.when(line.rlike("[0-9@]"), _pseudonymised(line, key)).otherwise(line),
    )
    return docs.withColumn(text_col, F.array_join(lines, "\n"))


def _pseudonymised(text: Column, key: str) -> Column:
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: _pseudonym(value, key))
    return F.array_join(
        F.zip_with(
            F.split(text, ANY, -1), found, lambda plain, value: F.concat(plain, F.coalesce(value, F.lit("")))
        ),
        "",
    )


def _pseudonym(value: Column, key: str) -> Column:
    def is_a(kind: str) -> Column:
        return value.rlike(rf"\A(?:{kind})\z")

    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(is_a(ACCOUNT), _account(value, key))
        .when(is_a(SECRET), _refill(value, _permuted(value, key, letters=6), "[0-9A-Fa-f]"))
        .when(is_a(ADDRESS), _address(value, key))
        .when(is_a(DATE), _date(value, key))
        .when(
            is_a(CARD) & ~is_a(PHONE),
            _once(digits, lambda card: F.when(_luhn(card) == 0, _card(value, card, key)).otherwise(value)),
        )
        .otherwise(
            _refill(value, F.concat(F.substr(digits, F.lit(1), F.lit(1)), _permuted(F.substr(digits, F.lit(2)), key)), "[0-9]")
        )
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _digest(key: str, step: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), half).cast("binary"), 512)


def _number(digest: Column) -> Column:
    return F.conv(F.substr(digest, F.lit(1), F.lit(15)), 16, 10).cast("long")


def _permuted(value: Column, key: str, letters: int = 26) -> Column:
    """Feistel permutation of a string of digits and letters, in lower case.

    An ASCII digit stays a digit, an ASCII letter one of the first ``letters`` letters, a
    letter of ``SCRIPTS`` in its script; other characters stay. The halves swap roles
    each round.
    """
    value = F.lower(value)
    half = F.floor(F.length(value) / 2).cast("int")

    def shifted(part: Column, digest: Column) -> Column:
        def one(char: Column, at: Column) -> Column:
            step = F.conv(F.substr(digest, 2 * (at % 64) + 1, F.lit(2)), 16, 10).cast("int")
            code = F.ascii(char)
            moved = F.lit(None).cast("int")
            for first, size in SCRIPTS:
                moved = F.when(code.between(first, first + size - 1), (code - first + step) % size + first).otherwise(moved)
            other = F.decode(F.unhex(F.lpad(F.hex(moved), 4, "0")), "UTF-16BE")
            return (
                F.when(char.rlike("[0-9]"), F.char((code - 48 + step) % 10 + 48))
                .when(char.rlike("[a-z]"), F.char((code - 97 + step) % letters + 97))
                .when(code < 128, char)
                .otherwise(F.coalesce(other, char))
            )

        return F.array_join(F.transform(F.split(part, ""), one), "")

    def one_round(state: Column, step: Column) -> Column:
        right = state["right"]
        return F.struct(
            right.alias("left"), _once(_digest(key, step, right), lambda digest: shifted(state["left"], digest)).alias("right")
        )

    start = F.struct(
        F.substr(value, F.lit(1), half).alias("left"), F.substr(value, half + 1).alias("right")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda end: F.concat(end["left"], end["right"])
    )


def _refill(value: Column, filling: Column, places: str) -> Column:
    """``value`` with its characters of class ``places`` replaced, in order, by those
    of ``filling``; upper case stays upper case."""

    def refilled(filling: Column) -> Column:
        def one(char: Column, at: Column) -> Column:
            before = F.length(F.regexp_replace(F.substr(value, F.lit(1), at), places.replace("[", "[^", 1), ""))
            new = F.substr(filling, before + 1, F.lit(1))
            return F.when(char.rlike(places), F.when(char.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)).otherwise(char)

        return F.array_join(F.transform(F.split(value, ""), one), "")

    return _once(filling, refilled)


def _email(value: Column, key: str) -> Column:
    """Local part and domain change; dots and the top-level domain stay."""
    top = F.regexp_extract(value, r"\.\p{L}+\z", 0)
    name = F.substr(value, F.lit(1), F.length(value) - F.length(top))
    plain = F.regexp_replace(name, r"[^0-9\p{L}]", "")
    return F.concat(_refill(name, _permuted(plain, key), r"[0-9\p{L}]"), top)


def _luhn(digits: Column) -> Column:
    """Sum of the digits modulo 10, every second one from the right doubled."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - at, F.lit(1)).cast("int") * (1 + at % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10


def _card(value: Column, digits: Column, key: str) -> Column:

    def with_check(body: Column) -> Column:
        return F.concat(body, ((10 - _luhn(F.concat(body, F.lit("0")))) % 10).cast("string"))

    body = _permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    return _refill(value, _once(body, with_check), "[0-9]")


def _mod97(code: Column) -> Column:
    """An account number's remainder: country and check digits last, A=10 ... Z=35."""
    turned = F.split(F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4))), "")

    def add(rest: Column, char: Column) -> Column:
        letter = char.rlike("[A-Z]")
        number = F.when(letter, F.ascii(char) - 55).otherwise(F.ascii(char) - 48)
        return (rest * F.when(letter, 100).otherwise(10) + number) % 97

    return F.aggregate(turned, F.lit(0), add)


def _account(value: Column, key: str) -> Column:
    code = F.replace(value, F.lit(" "), F.lit(""))
    country = F.substr(code, F.lit(1), F.lit(2))
    body = F.upper(_permuted(F.substr(code, F.lit(5)), key))
    check = F.lpad((98 - _mod97(F.concat(country, F.lit("00"), body))).cast("string"), 2, "0")
    return F.when(_mod97(code) == 1, _refill(value, F.concat(country, check, body), "[0-9A-Z]")).otherwise(value)


def _two_digits(bases: tuple[int, int], left: Column, right: Column, key: str, done: Callable[[Column], Column]) -> Column:
    """Feistel permutation of a pair of digits in the two bases."""

    def one_round(state: Column, step: Column) -> Column:
        fixed, moved = state["left"], state["right"]
        right = (moved + _number(_digest(key, step, fixed.cast("string")))) % bases[1]
        left = (fixed + _number(_digest(key, step + ROUNDS, right.cast("string")))) % bases[0]
        return F.struct(left.alias("left"), right.alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, one_round, done)


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.cast("int"))

    def dotted(end: Column) -> Column:
        return F.concat_ws(
            ".", *(F.shiftright(end[half], bits).bitwiseAND(F.lit(255)).cast("string")
                   for half in ("left", "right") for bits in (8, 0))
        )

    changed = _two_digits((65536, 65536), octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], key, dotted)
    return F.when(F.array_max(octets) <= 255, changed).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Another day between 1900 and 2099 in the same notation; day before month if
    that makes a valid date, else month before day."""
    layouts = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "dd/MM/yyyy", "dd-MM-yyyy", "MM/dd/yyyy", "MM-dd-yyyy")
    out = value
    for layout in reversed(layouts):
        shape = rf"\A{layout.replace('.', '[.]').replace('yyyy', '[0-9]{4}').replace('MM', '[0-9]{2}').replace('dd', '[0-9]{2}')}\z"
        day = F.try_to_date(value, layout)
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))

        changed = _two_digits(
            DAY_BASES, F.floor(number / DAY_BASES[1]), number % DAY_BASES[1], key,
            lambda end: F.date_add(
                F.lit(FIRST_DAY).cast("date"), (end["left"] * DAY_BASES[1] + end["right"]).cast("int")
            ),
        )
        valid = value.rlike(shape) & day.isNotNull() & number.between(0, DAY_BASES[0] * DAY_BASES[1] - 1)
        out = F.when(valid, F.date_format(changed, layout)).otherwise(out)
    return out
