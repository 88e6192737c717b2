r"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Mail addresses, telephone, card and social-security numbers, IP addresses and
dates are replaced by others of the same format. Each replacement is a keyed permutation
(a Feistel network of ``ROUNDS`` rounds over SHA-256), so different values stay different
and equal values get the same pseudonym in every document:

- characters stay digits, lower-case or capital letters; punctuation stays in place;
- a card number has a valid checksum and so has its pseudonym; other long numbers stay.
  Groups of digits with one separator get the same pseudonym as the unbroken number;
- telephone numbers are linked by their digits, however these are grouped;
- a social-security number stays one that can be issued; others are left alone;
- the parts of an IP address stay between 0 and 255; parts above that mean no address;
- a date becomes a valid date of the same 400-year cycle; impossible dates stay.

A mail address keeps its domain and a telephone number its country code. Null texts stay
null. The key is part of the query plan, so keep plans as private as the key.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text_batches import unused_name
from starloom.sources import read_table

KEY_SETTING = "spark.starloom.pseudonym.key"
ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
MAIL = r"(?<![\w.+-])[\w.+-]++@\w[\w-]*+(?:\.\w[\w-]*+)+"
ADDRESS = rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\w)"
ISO_DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\d-])"
DAY_DATE = r"(?<![\w/])\d{2}/\d{2}/\d{4}(?![\w/])"
PHONE = r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3}[ .-]?\d{4}(?!\w)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
CARD = r"\d(?:[ -]?\d){12,18}"
# Up to five whole groups of digits with one separator, seen from every number that begins one.
CARD_GROUPS = r"(?=\d)(?<!\w)(?=\d(?:[ -]?\d){12})(?=(\d{4,19}+(?!\w)(?:([ -])\d{1,15}+(?!\w)(?:\2\d{1,15}+(?!\w)){0,3})?))\d"
BEFORE_CARD, AFTER_CARD = "|".join((MAIL, ADDRESS, ISO_DATE, DAY_DATE, SOCIAL)), PHONE
# Gregorian dates repeat every 146,097 = 189 * 773 days.
CYCLE_DAYS, CYCLE_PARTS = 146_097, (189, 773)
# Numbers that a part of a social-security number can have: 001 to 899 but 666, 01 to 99, 0001 to 9999.
SOCIAL_PARTS = 898, 99, 9999


def keyed_hash(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(part.cast("string") for part in parts)), 256)


def keyed_number(key: str, *parts: Column) -> Column:
    return F.conv(F.substring(keyed_hash(key, *parts), 1, 12), 16, 10).cast("bigint")


def shift_characters(text: Column, stream: Column) -> Column:
    """Move every letter and digit on within its kind by the bytes of a hexadecimal stream."""
    def moved(at: Column) -> Column:
        char = F.substring(text, at, F.lit(1))
        by = F.conv(F.substring(stream, (at * 2 - 2) % 64 + 1, F.lit(2)), 16, 10).cast("int")
        turned = lambda first, size: F.char(F.lit(first) + (F.ascii(char) - first + by) % size)
        return (F.when(char.between("0", "9"), turned(48, 10)).when(char.between("a", "z"), turned(97, 26))
                .when(char.between("A", "Z"), turned(65, 26)).otherwise(char))
    return F.when(F.length(text) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), moved), "")).otherwise("")


def permute_characters(text: Column, key: str) -> Column:
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    turn = lambda s, i: F.struct(s["b"].alias("a"), shift_characters(s["a"], keyed_hash(key, i, s["b"])).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def permute_number(value: Column, high: int, low: int, key: str) -> Column:
    """A keyed permutation of the numbers below ``high * low``."""
    start = F.struct(F.floor(value / low).cast("bigint").alias("a"), (value % low).cast("bigint").alias("b"))
    turn = lambda s, i: F.struct(
        F.when(i % 2 == 0, (s["a"] + keyed_number(key, i, s["b"])) % high).otherwise(s["a"]).alias("a"),
        F.when(i % 2 == 1, (s["b"] + keyed_number(key, i, s["a"])) % low).otherwise(s["b"]).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * low + s["b"])


def check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid when it follows ``digits``."""
    def weighed(at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        return F.when((F.length(digits) - at) % 2 == 0, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighed), F.lit(0), lambda a, b: a + b)
    return (F.lit(10) - total % 10) % 10


def bare_digits(value: Column) -> Column:
    return F.translate(value, " -", "")


def card_numbers(text: Column) -> Column:
    """Every card number of a text as it is written; of groups in a row, the fewest that make one."""
    starts = F.array_distinct(F.regexp_extract_all(text, F.lit(CARD_GROUPS), F.lit(1)))

    def first_groups(count: int) -> Column:
        pattern = rf"^\d+(?:[ -]\d+){{{count - 1}}}(?!\d)"
        return F.transform(starts, lambda groups: F.regexp_extract(groups, pattern, 0))

    def valid(value: Column) -> Column:
        digits = bare_digits(value)
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        return F.when(F.length(digits).between(13, 19), check_digit(body) == F.substring(digits, -1, 1).cast("int")).otherwise(False)

    return F.array_distinct(F.filter(F.concat(*map(first_groups, range(1, 6))), valid))


def personal_pattern(text: Column) -> Column:
    """Regular expression for the personal data of one text, its card numbers by value."""
    cards = F.when(text.rlike(CARD), F.array_join(card_numbers(text), "|")).otherwise("")
    by_value = F.when(cards != "", F.concat(F.lit(r"(?<!\w)(?:"), cards, F.lit(r")(?!\w)|"))).otherwise("")
    return F.concat(F.lit(BEFORE_CARD + "|"), by_value, F.lit(AFTER_CARD))


def permute_card(value: Column, key: str) -> Column:
    """Permute all digits but the last, which becomes the valid one; separators stay in place."""
    digits = bare_digits(value)
    body = permute_characters(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    other = F.concat(body, check_digit(body).cast("string"))
    return put_digits(value, other)


def put_digits(value: Column, digits: Column) -> Column:
    """``value`` with other ``digits`` in the places of its own."""
    def written(at: Column) -> Column:
        char = F.substring(value, at, F.lit(1))
        before = F.regexp_replace(F.substring(value, F.lit(1), at), r"\D", "")
        return F.when(char.between("0", "9"), F.substring(digits, F.length(before), F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), written), "")


def permute_digits(value: Column, key: str) -> Column:
    """Permute the digits of a value by themselves; everything else stays in place."""
    return put_digits(value, permute_characters(F.regexp_replace(value, r"\D", ""), key))


def permute_date(value: Column, pattern: str, key: str) -> Column:
    day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
    number = F.date_diff(day, F.lit("1800-01-01").cast("date"))
    other = F.floor(number / CYCLE_DAYS) * CYCLE_DAYS + permute_number(F.pmod(number, F.lit(CYCLE_DAYS)), *CYCLE_PARTS, key)
    return F.coalesce(F.date_format(F.date_add(F.lit("1800-01-01").cast("date"), other.cast("int")), pattern), value)


def permute_address(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"), lambda a, part: a * 256 + part.cast("bigint"))
    other = permute_number(number, 65536, 65536, key)
    return F.aggregate(F.array(other), F.lit(""), lambda _, n: F.concat_ws(
        ".", *((F.floor(n / 256 ** k).cast("bigint") % 256).cast("string") for k in (3, 2, 1, 0))))


def permute_social(value: Column, key: str) -> Column:
    area, group, serial = (F.split(value, "-")[i].cast("bigint") for i in range(3))
    areas, groups, serials = SOCIAL_PARTS
    number = ((area - 1 - (area > 666).cast("int")) * groups + group - 1) * serials + serial - 1
    other = permute_number(number, areas, groups * serials, key)

    def written(n: Column) -> Column:
        place = F.floor(n / (groups * serials)) + 1
        parts = (place + (place >= 666).cast("int"), F.floor(n / serials) % groups + 1, n % serials + 1)
        return F.concat_ws("-", *(F.lpad(part.cast("string"), size, "0") for part, size in zip(parts, (3, 2, 4), strict=True)))
    return F.aggregate(F.array(other), F.lit(""), lambda _, n: written(n))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``personal_pattern`` finds."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)
    at = F.instr(value, "@")
    return (F.when(at > 0, F.concat(permute_characters(F.substring(value, F.lit(1), at - 1), key),
                                    F.substring(value, at, F.length(value))))
            .when(whole(ADDRESS), permute_address(value, key))
            .when(whole(ISO_DATE), permute_date(value, "yyyy-MM-dd", key))
            .when(whole(DAY_DATE), permute_date(value, "dd/MM/yyyy", key))
            .when(whole(SOCIAL), permute_social(value, key))
            .when(whole(CARD), permute_card(value, key))
            .otherwise(F.concat(code, permute_digits(F.substring(value, F.length(code) + 1, F.length(value)), key))))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with pseudonyms in ``text``, and ``n_replaced``, the number of values found."""
    pattern, values = unused_name(documents, "pattern"), unused_name(documents, "values")
    found = (documents.withColumn(pattern, personal_pattern(F.col("text")))
             .withColumn(values, F.regexp_extract_all("text", F.col(pattern), F.lit(0))))
    parts = F.split("text", F.col(pattern), -1)
    replaced = F.concat(F.get(parts, F.lit(0)), F.array_join(F.zip_with(
        F.transform(values, lambda value: pseudonym(value, key)), F.slice(parts, F.lit(2), F.size(values)),
        lambda value, rest: F.concat(value, rest)), ""))
    return (found.withColumn("text", F.when(F.size(values) > 0, replaced).otherwise(F.col("text")))
            .withColumn("n_replaced", F.greatest(F.lit(0), F.size(values)).cast("long")).drop(values, pattern))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data.

    The key comes from the setting ``spark.starloom.pseudonym.key``; without it a new one is
    drawn, which links equal values within this run only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)
    return pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
