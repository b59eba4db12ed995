"""A battery of randomness tests for tokens that may be keys, in built-in expressions only.

A generated key is a string of independent, uniform draws from the alphabet of its encoding. Each
test gives the chance that such a string would look as orderly as the token does. Words, names,
paths and placeholders get tiny chances, and keys get chances spread evenly from 0 to 1.
"""

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeworks.functions.literals import typed_literal
from tapeworks.llm.columns import let

# The encodings of keys, smallest first, each with its symbols in the order of their values.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Pooled cells, in which even a short token has counts large enough for a chi-squared test.
_CLASSES = [
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    digits + "+/-_",
]

_MIN_P_VALUE = 1e-300


def detect_encoding(token: Column) -> Column:
    """The smallest encoding that can spell a token.

    It is null if there is none, and for plain words and numbers: a key mixes at least two of
    digits, small letters and capitals.
    """
    kinds = sum(token.rlike(kind).cast("int") for kind in ("[0-9]", "[a-z]", ".[A-Z]"))
    fits = (
        F.when(token.rlike(f"^[{re.escape(ALPHABETS[name])}]+$"), name)
        for name in ALPHABETS
    )
    return F.when(kinds >= 2, F.coalesce(*fits))


def combined_p_value(token: Column, encoding: Column) -> Column:
    """The tests' four p-values as one, by Fisher's method."""

    def combined(tests: Column) -> Column:
        names = ("symbols", "classes", "runs", "serial")
        half = -sum(
            F.log(F.greatest(tests[name], F.lit(_MIN_P_VALUE))) for name in names
        )
        return let(half, lambda h: F.exp(-h) * (1 + h + h * h / 2 + h * h * h / 6))

    return let(run_randomness_tests(token, encoding), combined)


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """The p-values of a token, as a struct.

    ``symbols`` and ``classes`` test the uniformity of single symbols and of kinds of symbol,
    ``runs`` counts the runs in the lower and upper half of the alphabet, and ``serial`` tests the
    correlation of each symbol's value with the next.
    """

    def tests(alphabet: Column) -> Column:
        size = F.length(alphabet)
        values = F.transform(
            F.split(token, ""), lambda c: F.position(c, alphabet) - (size + 1) / 2
        )
        return let(
            values,
            lambda centred: F.struct(
                _symbol_uniformity_test(token, alphabet).alias("symbols"),
                _class_uniformity_test(token, alphabet).alias("classes"),
                _runs_test(centred).alias("runs"),
                _serial_correlation_test(centred, size).alias("serial"),
            ),
        )

    return let(typed_literal(ALPHABETS, "map<string, string>")[encoding], tests)


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    length, size = F.length(token), F.length(alphabet)
    squares = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda total, symbol: total
        + F.pow(length - F.length(F.replace(token, symbol)), 2),
    )
    return _chi_squared_tail(squares * size / length - length, size - 1)


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    def cell(members: str) -> Column:
        member = F.lit(f"[{re.escape(members)}]")
        seen = F.regexp_count(token, member)
        possible = F.regexp_count(alphabet, member)
        due = possible / F.length(alphabet) * F.length(token)
        return F.struct(seen.alias("seen"), due.alias("due"))

    def tail(cells: Column) -> Column:
        statistic = F.aggregate(
            cells, F.lit(0.0), lambda total, c: total + F.pow(c.seen - c.due, 2) / c.due
        )
        return _chi_squared_tail(statistic, F.size(cells) - 1)

    return let(F.filter(F.array(*map(cell, _CLASSES)), lambda c: c.due > 0), tail)


def _runs_test(centred: Column) -> Column:
    """Each of the steps from one symbol to the next starts a new run with a chance of a half."""
    steps = F.size(centred) - 1
    changes = F.size(
        F.filter(_neighbour_products(centred), lambda product: product < 0)
    )
    return 2 * _normal_tail(F.abs(2 * changes - steps) / F.sqrt(steps))


def _serial_correlation_test(centred: Column, size: Column) -> Column:
    variance = (size * size - 1) / 12
    total = F.aggregate(_neighbour_products(centred), F.lit(0.0), lambda a, b: a + b)
    return 2 * _normal_tail(F.abs(total) / variance / F.sqrt(F.size(centred) - 1))


def _neighbour_products(values: Column) -> Column:
    steps = F.size(values) - 1
    return F.zip_with(
        F.slice(values, 1, steps), F.slice(values, 2, steps), lambda a, b: a * b
    )


def _chi_squared_tail(statistic: Column, degrees: Column) -> Column:
    """By the cube-root transformation of Wilson and Hilferty."""
    variance = 2 / (9 * degrees)
    return _normal_tail((F.cbrt(statistic / degrees) - 1 + variance) / F.sqrt(variance))


def _normal_tail(score: Column) -> Column:
    """By the formula of Börjesson and Sundberg, which is within 0.3% however far out."""

    def tail(z: Column) -> Column:
        density = F.exp(-z * z / 2) / F.sqrt(2 * F.pi())
        beyond = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        return F.when(z >= 0, F.least(beyond, F.lit(0.5))).otherwise(1 - beyond)

    return let(score, tail)
