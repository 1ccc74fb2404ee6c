"""Keyed, format-preserving pseudonymization of personal identifiers, dates and email addresses in pure Spark SQL.

Each validated value is encoded as mixed-radix symbols and permuted by a Feistel network. The mapping is deterministic
and one-to-one, so it preserves referential integrity across documents without a lookup table or a shuffle. Check
digits are recomputed, so a pseudonym passes the same validation as the original.

PII kinds are matched sequentially, highest confidence first. Only values that pass validation are masked with a
placeholder, so an invalid match of one kind never hides a valid value of another.
"""

import hashlib
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.arrays import let, once, prefix_sums
from tallyfold.llm.columns import isolate_columns, restore_columns

Permutation = Callable[[Column, Column], Column]

FEISTEL_ROUNDS = 10
# The 73,049 days from 1900 to 2099, encoded as two symbols.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
# Cycle walking re-permutes a date until it fits the original format. At least a fifth of all dates fit any format.
MAX_CYCLE_WALK_STEPS = 160
# Each character is replaced within its own range: digits, or Latin, Greek and Cyrillic letters by case.
SYMBOL_RANGES = (
    "0-9",
    "A-Z",
    "a-z",
    "À-Ö",
    "Ø-ß",
    "à-ö",
    "ø-ÿ",
    "Ā-ž",
    "α-ω",
    "А-Я",
    "а-я",
)
SYMBOLS = "".join(SYMBOL_RANGES)
# Placeholders are Unicode private-use characters. Any already in the text are masked like values and restored intact.
FIRST_PLACEHOLDER_CODEPOINT = 0xE000
REDACTION_CONF_KEY = "spark.sql.redaction.string.regex"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# A number must not be part of a word or a longer dotted number. The ISO 8601 "T" time separator may follow it.
NUMBER_START = r"(?<!\w)(?<!\d\.)"
NUMBER_END = r"(?!(?!T\d\d:)\w|\.\d)"
# Country codes by IBAN length. The length determines where a space-separated IBAN ends.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW",
    31: "MT",
}
KNOWN_IBAN = "|".join(
    rf"(?:{'|'.join(codes.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, codes in IBAN_COUNTRIES.items()
)
GENERIC_IBAN = (
    r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4})(?: \d{4}){1,6}(?: \d{1,3})?)"
)
# Lowercase IBANs require a known country code and complete groups, to avoid false positives in prose.
LOWERCASE_IBAN = rf"(?=[a-z]{{2}}\d\d(?: ?[a-z\d]{{4}}){{2}})(?:{KNOWN_IBAN.lower()})"
CARD = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
YEAR = r"(?:19|20)\d\d"
NUMBER_PATTERNS = {
    "iban": rf"(?=[A-Z]{{2}}\d\d(?! [A-Z]{{2}}\d\d))(?:{KNOWN_IBAN}|{GENERIC_IBAN})|{LOWERCASE_IBAN}",
    "date": rf"{YEAR}(?:-\d\d-\d\d|/\d\d?/\d\d?)|(?:\d\d?\.\d\d?\.|\d\d?/\d\d?/){YEAR}",
    "ipv4": rf"{OCTET}(?:\.{OCTET}){{3}}",
    # A card may start at any digit group, e.g. after a year. Possessive matching avoids stack growth on long sequences.
    "card": rf"{CARD}(?:[ -]\d{{4,6}}{NUMBER_END})*+",
    "ssn": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ -]?\d){7,14}",
}
PATTERNS = {
    "email": rf"(?<![{SYMBOLS}_.%+-])[{SYMBOLS}_.%+-]{{1,64}}+@[A-Za-z\d.-]{{1,253}}\.[A-Za-z]{{2,24}}",
    **{
        kind: f"{NUMBER_START}(?:{pattern}){NUMBER_END}"
        for kind, pattern in NUMBER_PATTERNS.items()
    },
}


def pseudonymize(
    docs: DataFrame, secret: str, kinds: Sequence[str] = tuple(PATTERNS)
) -> DataFrame:
    """Replace the selected ``kinds`` of PII in ``text`` with pseudonyms, and add an ``n_<kind>`` count for each.

    Cards must pass the Luhn check and IBANs the mod-97 check; SSNs and IPv4 addresses must be in range, and dates must
    be valid and between 1900 and 2099. Anything else is left unchanged. When valid values overlap, the kind listed
    first in ``PATTERNS`` takes precedence. Pseudonyms preserve length, separators and letter case, as well as a card's
    first digit, the country code of an IBAN or phone number, and the domain of an email address.

    Values that differ only in separators, case or date format map consistently. Slash-separated dates are parsed
    month-first where possible, otherwise day-first. That day-first format and unpadded formats cannot represent every
    date, so they map consistently for identical values, but across formats only when the pseudonym fits both.

    Null and empty texts are unchanged and get counts of 0. Each row is processed independently and in full, so
    duplicates are preserved and empty input gives empty output. Anyone with ``secret`` can reverse the pseudonyms, so
    the session is configured to redact the key from printed and logged query plans.
    """
    if not secret or not kinds or not set(kinds) <= PATTERNS.keys():
        raise ValueError(f"Give a secret, and kinds out of {', '.join(PATTERNS)}.")
    key = hashlib.sha256(secret.encode()).hexdigest()
    text = F.col("text")
    _redact_keys(docs.sparkSession)
    placeholders = {
        kind: chr(FIRST_PLACEHOLDER_CODEPOINT + index)
        for index, kind in enumerate(PATTERNS)
        if kind in kinds
    }

    df = isolate_columns(docs, "text").withColumn(
        "has_values", once(text.rlike(r"[\d@]"))
    )
    for kind, placeholder in placeholders.items():
        masked = _mask_values(
            text, kind, placeholder, partial(feistel, key=f"{key}/{kind}")
        )
        unchanged = _masked_text_struct(text, F.array().cast("array<string>"))
        df = df.withColumn(
            kind, once(F.when(F.col("has_values"), masked).otherwise(unchanged))
        )
        df = df.withColumns({"text": F.col(kind).text, kind: F.col(kind).pseudonyms})

    def fill_placeholders(masked_text: Column, entry: Column) -> Column:
        return F.when(
            F.size(entry.pseudonyms) > 0,
            _replace_matches(masked_text, entry.text, entry.pseudonyms),
        ).otherwise(masked_text)

    replacements = F.array(
        *[
            _masked_text_struct(F.lit(placeholder), F.col(kind))
            for kind, placeholder in placeholders.items()
        ]
    )
    pseudonymized = F.aggregate(replacements, text, fill_placeholders)
    counts = {
        f"n_{kind}": F.size(F.array_remove(kind, placeholder)).cast("long")
        for kind, placeholder in placeholders.items()
    }
    return restore_columns(
        df.withColumns({"text": pseudonymized, **counts}), docs, "text", *counts
    )


def feistel(symbols: Column, radices: Column, key: str) -> Column:
    """Apply a keyed Feistel permutation to an array of up to 64 integers, each less than its radix.

    The two halves are the even and odd indices. Each round adds a keyed SHA-512 digest of one half to the other, using
    four hex digits per symbol.
    """

    def apply_rounds(radices: Column) -> Column:
        def apply_round(state: Column, round_num: Column) -> Column:
            def shift_symbol(digest: Column, symbol: Column, index: Column) -> Column:
                offset = F.conv(
                    F.substring(digest, F.shiftright(index, 1) * 4 + 1, 4), 16, 10
                ).cast("int")
                return F.when(
                    (index + round_num) % 2 == 0, (symbol + offset) % radices[index]
                ).otherwise(symbol)

            fixed_half = F.filter(state, lambda _, index: (index + round_num) % 2 == 1)
            message = F.concat_ws(
                ",",
                F.lit(key),
                F.concat(F.array(round_num), radices, fixed_half).cast("array<string>"),
            )
            return let(
                F.sha2(message, 512),
                lambda digest: F.transform(
                    state, lambda s, i: shift_symbol(digest, s, i)
                ),
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), symbols, apply_round
        )

    return let(radices, apply_rounds)


def _redact_keys(spark: SparkSession) -> None:
    key_regex = f"[0-9a-f]{{64}}(?=/(?:{'|'.join(PATTERNS)}))"
    current_regex = spark.conf.get(REDACTION_CONF_KEY, None)
    current_regex = (
        current_regex
        or spark.sparkContext.getConf().get("spark.redaction.string.regex")
        or key_regex
    )
    spark.conf.set(
        REDACTION_CONF_KEY,
        current_regex if key_regex in current_regex else f"{key_regex}|{current_regex}",
    )


def _masked_text_struct(text: Column, pseudonyms: Column) -> Column:
    """Build a struct of the masked ``text`` and the ``pseudonyms`` that replace its placeholders."""
    return F.struct(text.alias("text"), pseudonyms.alias("pseudonyms"))


def _mask_values(
    text: Column, kind: str, placeholder: str, permute: Permutation
) -> Column:
    """Replace valid values of one kind with ``placeholder`` and return a ``_masked_text_struct``."""
    pattern = f"{PATTERNS[kind]}|{placeholder}"

    def mask_if_valid(candidate: Column, pseudonym: Column) -> Column:
        return _masked_text_struct(
            F.nvl2(pseudonym, F.lit(placeholder), candidate),
            F.array_compact(F.array(pseudonym)),
        )

    def mask_candidate(candidate: Column) -> Column:
        if kind == "card":
            validated = _mask_cards(candidate, placeholder, permute)
        else:
            validated = let(
                PSEUDONYMIZERS[kind](candidate, permute),
                lambda pseudonym: mask_if_valid(candidate, pseudonym),
            )
        return F.when(
            candidate == placeholder, mask_if_valid(candidate, candidate)
        ).otherwise(validated)

    def merge_matches(matches: Column) -> Column:
        masked_text = F.when(
            F.size(matches) > 0, _replace_matches(text, pattern, matches.text)
        ).otherwise(text)
        return _masked_text_struct(masked_text, F.flatten(matches.pseudonyms))

    return let(
        F.transform(_extract_matches(text, pattern), mask_candidate), merge_matches
    )


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    local_part = _permute_characters(F.substring_index(value, "@", 1), permute)
    return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    def mod97(account: Column, prefix: Column) -> Column:
        numbers = F.transform(
            _extract_matches(F.concat(account, prefix), r"\w"),
            lambda symbol: F.conv(symbol, 36, 10).cast("int"),
        )
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )

    def build_iban(account: Column) -> Column:
        return F.format_string(
            "%s%02d%s",
            country_code,
            98 - mod97(account, F.rpad(country_code, 4, "0")),
            account,
        )

    country_code = F.left(value, F.lit(2))
    original_account = F.substr(value, F.lit(5))
    return F.when(
        build_iban(original_account) == value,
        let(_permute_characters(original_account, permute), build_iban),
    )


def _mask_cards(digit_groups: Column, placeholder: str, permute: Permutation) -> Column:
    """Mask valid card numbers in ``digit_groups`` and return a ``_masked_text_struct``. Other groups are unchanged."""

    def pseudonymize_card(card: Column) -> Column:
        body = F.concat(
            F.left(card.number, F.lit(1)),
            _permute_characters(
                F.substr(_strip_check_digit(card.number), F.lit(2)), permute
            ),
        )
        return let(body, _append_luhn_digit)

    def mask_card(text: Column, card: Column) -> Column:
        return F.overlay(
            text, F.lit(placeholder), card.start + 1, F.length(card.number)
        )

    def mask_all(cards: Column) -> Column:
        return _masked_text_struct(
            F.aggregate(F.reverse(cards), digit_groups, mask_card),
            F.transform(cards, pseudonymize_card),
        )

    return let(_find_valid_cards(digit_groups), mask_all)


def _find_valid_cards(digit_groups: Column) -> Column:
    """Return the ``start`` and ``number`` of each valid card in ``digit_groups``, keeping the first on overlap."""

    def append_if_disjoint(cards: Column, candidate: Column) -> Column:
        last = F.get(cards, F.size(cards) - 1)
        overlaps = candidate.start < last.start + F.length(last.number)
        return F.when(overlaps, cards).otherwise(F.concat(cards, F.array(candidate)))

    numbers = F.regexp_extract_all(
        digit_groups, F.lit(rf"(?=({CARD}(?!\d)|))\d+[ -]?"), 1
    )
    starts = prefix_sums(
        F.array_prepend(
            F.transform(
                _extract_matches(digit_groups, r"\d+[ -]"),
                lambda group: F.length(group),
            ),
            0,
        )
    )
    candidates = F.zip_with(
        starts,
        numbers,
        lambda start, number: F.struct(start.alias("start"), number.alias("number")),
    )
    valid_cards = F.filter(
        candidates,
        lambda card: (card.number != "")
        & (_append_luhn_digit(_strip_check_digit(card.number)) == card.number),
    )
    return F.aggregate(
        valid_cards,
        F.array().cast("array<struct<start: int, number: string>>"),
        append_if_disjoint,
    )


def _append_luhn_digit(body: Column) -> Column:
    digits = F.reverse(_extract_matches(body, r"\d").cast("array<int>"))
    terms = F.transform(
        digits, lambda d, i: F.when((i % 2 == 0) & (d < 9), d * 2 % 9).otherwise(d)
    )
    return F.concat(
        body,
        F.pmod(F.aggregate(terms, F.lit(0), lambda acc, term: acc - term), 10).cast(
            "string"
        ),
    )


def _strip_check_digit(number: Column) -> Column:
    return F.left(number, F.length(number) - 1)


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""
    area, group, serial = (F.split(value, "-")[index].cast("int") for index in range(3))
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return let(
        permute(ranks, F.lit([898, 99, 9999])),
        lambda permuted: F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        ),
    )


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a phone number, preserving calling codes +1 and +7, or the first two digits of any other code."""
    country_code = F.regexp_extract(value, r"^(?:\+[17]|\+\d[ -]?\d)?", 0)
    return F.concat(
        country_code,
        _permute_characters(F.substr(value, F.length(country_code) + 1), permute),
    )


def _pseudonymize_ipv4(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_matches(value, r"\d+")
    lower_bounds = F.transform(
        octets, lambda octet: F.element_at(F.lit([0, 10, 100]), F.length(octet))
    )
    radices = F.transform(
        octets, lambda octet: F.element_at(F.lit([10, 90, 156]), F.length(octet))
    )
    ranks = F.zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low)
    return F.array_join(
        F.zip_with(
            permute(ranks, radices),
            lower_bounds,
            lambda rank, low: (rank + low).cast("string"),
        ),
        ".",
    )


def _pseudonymize_date(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a date by cycle walking, which restricts the permutation to dates that fit the original format."""
    fields = F.split(value, r"\D")
    separator = F.regexp_substr(value, F.lit(r"\D"))
    requires_day_first = (separator == "/") & fields[0].cast("int").between(13, 31)
    ymd_indices = F.when(F.length(fields[0]) == 4, F.lit([0, 1, 2])).when(
        (separator == ".") | requires_day_first, F.lit([2, 1, 0])
    )

    def permute_day(day: Column) -> Column:
        offset = F.datediff(day, F.lit(FIRST_DAY))
        radix = DAY_RADICES[1]
        symbols = permute(
            F.array((offset / radix).cast("int"), offset % radix),
            F.lit(list(DAY_RADICES)),
        )
        return let(
            symbols,
            lambda permuted: F.date_add(
                F.lit(FIRST_DAY), permuted[0] * radix + permuted[1]
            ),
        )

    def cycle_walk(field_order: Column) -> Column:
        def try_format(day: Column) -> Column:
            parts = F.array(F.year(day), F.month(day), F.day(day)).cast("array<string>")
            unpadded = F.transform(
                fields,
                lambda _, index: parts[
                    (F.array_position(field_order, index) - 1).cast("int")
                ],
            )
            padded = F.zip_with(
                unpadded,
                fields,
                lambda new, old: F.lpad(
                    new, F.greatest(*map(F.length, (new, old))), "0"
                ),
            )
            formatted = F.call_function("concat_ws", separator, padded)
            fits_format = (F.length(formatted) == F.length(value)) & (
                ~requires_day_first | (F.day(day) > 12)
            )
            return F.struct(
                F.when(~fits_format, day).alias("day"),
                F.when(fits_format, formatted).alias("written"),
            )

        def step(state: Column, _: Column) -> Column:
            return F.when(state.day.isNull(), state).otherwise(
                let(permute_day(state.day), try_format)
            )

        day = F.array_join(
            F.transform(field_order, lambda index: fields[index]), "-"
        ).try_cast("date")
        initial_state = F.struct(
            day.alias("day"), F.lit(None).cast("string").alias("written")
        )
        return F.aggregate(
            F.array_repeat(F.lit(0), MAX_CYCLE_WALK_STEPS), initial_state, step
        ).written

    # Field indices of the year, month and day; the default is month-first.
    return let(ymd_indices.otherwise(F.lit([2, 0, 1])), cycle_walk)


# Each function takes a match of its kind's pattern and returns the pseudonym, or null if validation fails.
PSEUDONYMIZERS = {
    "email": _pseudonymize_email,
    "iban": _pseudonymize_iban,
    "date": _pseudonymize_date,
    "ipv4": _pseudonymize_ipv4,
    "ssn": _pseudonymize_ssn,
    "phone": _pseudonymize_phone,
}


def _permute_characters(value: Column, permute: Permutation) -> Column:
    """Permute the digits and letters of a value, keeping each within its range in ``SYMBOL_RANGES``."""
    alphabets = [
        "".join(map(chr, range(ord(first), ord(last) + 1)))
        for first, _, last in SYMBOL_RANGES
    ]

    def encode_character(character: Column) -> Column:
        alphabet = F.filter(F.lit(alphabets), lambda chars: chars.contains(character))[
            0
        ]
        return let(
            alphabet,
            lambda chars: F.struct(
                chars.alias("alphabet"), (F.instr(chars, character) - 1).alias("symbol")
            ),
        )

    def permute_and_decode(encoded: Column) -> Column:
        symbols = permute(
            encoded.symbol,
            F.transform(encoded.alphabet, lambda alphabet: F.length(alphabet)),
        )
        return F.zip_with(
            encoded.alphabet,
            symbols,
            lambda alphabet, symbol: F.substring(alphabet, symbol + 1, 1),
        )

    return _replace_matches(
        value,
        f"[{SYMBOLS}]",
        let(
            F.transform(_extract_matches(value, f"[{SYMBOLS}]"), encode_character),
            permute_and_decode,
        ),
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(
    text: Column, pattern: Column | str, replacements: Column
) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = F.split(text, pattern)
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )
