"""Validators for candidate regex matches, as Spark expressions that never return null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersieve.llm.columns import bind


def is_card_number(candidate: Column) -> Column:
    """Check for 13 to 19 digits with a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _passes_mod10_checksum(candidate, 13, 19, luhn_term)


def is_routing_number(candidate: Column) -> Column:
    """Check for nine digits with a valid US (ABA) routing number checksum (weights 3, 7, 1)."""

    def weighted_term(digit: Column, index: Column) -> Column:
        return digit * F.get(F.lit([1, 7, 3]), index % 3)

    return _passes_mod10_checksum(candidate, 9, 9, weighted_term)


def is_iban(candidate: Column) -> Column:
    """Check for 15 to 34 alphanumerics that equal 1 mod 97 with the first four moved to the end."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        code = F.ascii(char)
        as_digit = 10 * remainder + code - ord("0")
        as_letter = 100 * remainder + code - ord("A")
        return F.when(code <= ord("9"), as_digit).otherwise(as_letter + 10) % 97

    def validate(iban: Column) -> Column:
        rotated = F.concat(F.substring(iban, 5, 30), F.substring(iban, 1, 4))
        remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
        return F.when(F.length(iban).between(15, 34), remainder == 1).otherwise(False)

    return bind(F.replace(candidate, F.lit(" ")), validate)


def is_ipv4(candidate: Column) -> Column:
    """Check that every dot-separated octet is an integer no greater than 255."""
    return F.forall(
        F.split(candidate, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_ipv6(candidate: Column) -> Column:
    """Check for eight groups, or three to seven groups with a single `::` replacing the rest."""
    n_groups = F.regexp_count(candidate, F.lit("[^:]+"))
    n_gaps = F.regexp_count(candidate, F.lit("::"))
    return F.when(n_gaps == 0, n_groups == 8).otherwise(
        (n_gaps == 1) & n_groups.between(3, 7)
    )


def is_phone_number(candidate: Column) -> Column:
    """Check for 9 to 15 digits."""
    return F.length(_extract_digits(candidate)).between(9, 15)


def is_social_security_number(candidate: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~candidate.rlike("^(000|666|9)|-00-|-0000$")


def mixes_letters_and_digits(candidate: Column) -> Column:
    """Check for both letters and digits, to tell generated values from words and plain numbers."""
    return candidate.rlike("[0-9]") & candidate.rlike("[A-Za-z]")


def _extract_digits(candidate: Column) -> Column:
    return F.regexp_replace(candidate, "[^0-9]+", "")


def _passes_mod10_checksum(
    candidate: Column,
    min_digits: int,
    max_digits: int,
    term_func: Callable[[Column, Column], Column],
) -> Column:
    """Check the digit count and that `term_func(digit, index from the right)` sums to 0 mod 10."""

    def validate(digits: Column) -> Column:
        terms = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, index: term_func(F.ascii(digit) - ord("0"), index),
        )
        total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.when(
            F.length(digits).between(min_digits, max_digits), total % 10 == 0
        ).otherwise(False)

    return bind(_extract_digits(candidate), validate)
