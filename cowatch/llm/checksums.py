"""Column expressions that validate identifiers by checksum or format to rule out false positives."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cowatch.functions.arrays import let


def is_card_number(value: Column) -> Column:
    """Check for 13 to 19 digits with a valid Luhn checksum."""

    def add_luhn_digit(acc: Column, digit: Column, index_from_right: Column) -> Column:
        doubled = F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return acc + F.when(index_from_right % 2 == 1, doubled).otherwise(digit)

    return let(
        _extract_digits(value),
        lambda d: F.length(d).between(13, 19)
        & (_fold_characters(d, add_luhn_digit) % 10 == 0),
    )


def is_iban(value: Column) -> Column:
    """Check for 15 to 34 characters that equal 1 mod 97 after moving the first four to the end."""

    def update_mod97(remainder: Column, char_value: Column, _: Column) -> Column:
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return let(
        rotated,
        lambda r: F.length(r).between(15, 34)
        & (_fold_characters(r, update_mod97) == 1),
    )


def is_routing_number(value: Column) -> Column:
    """Check a nine-digit value's ABA checksum: its 3-7-1 weighted sum must be a multiple of ten."""

    def add_weighted_digit(
        acc: Column, digit: Column, index_from_right: Column
    ) -> Column:
        return acc + digit * F.get(F.lit([1, 7, 3]), index_from_right % 3)

    return (value != "000000000") & (
        _fold_characters(value, add_weighted_digit) % 10 == 0
    )


def is_social_security_number(value: Column) -> Column:
    """Check that the area, group and serial numbers are in valid SSN ranges."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def is_ip_address(value: Column) -> Column:
    """Check that every octet is an integer no greater than 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_phone_number(value: Column) -> Column:
    """Check that the value contains 9 to 15 digits."""
    return F.length(_extract_digits(value)).between(9, 15)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _fold_characters(
    characters: Column, merge: Callable[[Column, Column, Column], Column]
) -> Column:
    """Fold from 0 over each character's base-36 value and zero-based index from the right."""
    return F.aggregate(
        F.sequence(F.length(characters), F.lit(1), F.lit(-1)),
        F.lit(0),
        lambda acc, remaining: merge(
            acc,
            F.conv(F.substring(characters, -remaining, 1), 36, 10).cast("int"),
            remaining - 1,
        ),
    )
