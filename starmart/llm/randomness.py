"""Statistical tests of whether a token is uniformly random over an encoding's alphabet."""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Common alphabets for secret keys, ordered by size and split into character classes.
ENCODINGS = {
    "hex_lower": (digits, "abcdef"),
    "hex_upper": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36_lower": (digits, ascii_lowercase),
    "base36_upper": (digits, ascii_uppercase),
    "base62": (ascii_uppercase, ascii_lowercase, digits),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}
_SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate("".join(parts))}
    for name, parts in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the matching encoding with the smallest alphabet, if any. Numbers and single-case words return None."""
    symbols = set(token)
    if any(
        symbols <= set(char_class)
        for char_class in (digits, ascii_lowercase, ascii_uppercase)
    ):
        return None
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the Sidak-corrected minimum p-value across all randomness tests. It is near 0 for structured text."""
    classes = ENCODINGS[encoding]
    values = _SYMBOL_VALUES[encoding]
    symbols = [values[symbol] for symbol in token]
    p_values = (
        symbol_uniformity_p_value(symbols, len(values)),
        class_uniformity_p_value(token, classes),
        runs_p_value([symbol in classes[0] for symbol in token]),
        serial_correlation_p_value(symbols),
    )
    return 1 - (1 - min(p_values)) ** len(p_values)


def symbol_uniformity_p_value(symbols: list[int], alphabet_size: int) -> float:
    """Return the p-value of Pearson's chi-squared test that all symbols are equally likely."""
    expected = len(symbols) / alphabet_size
    statistic = sum(
        count * count for count in Counter(symbols).values()
    ) / expected - len(symbols)
    return chi_squared_tail(statistic, alphabet_size - 1)


def class_uniformity_p_value(token: str, classes: tuple[str, ...]) -> float:
    """Return the chi-squared p-value for digit, uppercase and lowercase counts. Effective even on short tokens."""
    expected_per_symbol = len(token) / sum(map(len, classes))
    cells = [
        (sum(map(token.count, symbols)), expected_per_symbol * len(symbols))
        for symbols in classes
    ]
    return chi_squared_tail(
        sum((observed - expected) ** 2 / expected for observed, expected in cells),
        len(classes) - 1,
    )


def runs_p_value(flags: list[bool]) -> float:
    """Return the two-sided p-value of the Wald-Wolfowitz runs test on a binary sequence."""
    length, n_true = len(flags), sum(flags)
    mean = 2 * n_true * (length - n_true) / length + 1
    variance = (mean - 1) * (mean - 2) / (length - 1)
    n_runs = 1 + sum(previous != current for previous, current in pairwise(flags))
    return (
        _two_sided_p_value((n_runs - mean) / math.sqrt(variance))
        if variance > 0
        else 1.0
    )


def serial_correlation_p_value(symbols: list[int]) -> float:
    """Return the p-value of Knuth's serial correlation test on consecutive symbols."""
    length = len(symbols)
    mean = sum(symbols) / len(symbols)
    centred = [symbol - mean for symbol in symbols]
    sum_of_squares = math.sumprod(centred, centred)
    if not sum_of_squares:
        return 0.0
    correlation = math.sumprod(centred, centred[1:] + centred[:1]) / sum_of_squares
    std_dev = math.sqrt(length * (length - 3) / (length + 1)) / (length - 1)
    return _two_sided_p_value((correlation + 1 / (length - 1)) / std_dev)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the probability that a chi-squared variable with ``dof`` degrees of freedom exceeds ``statistic``."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half)))


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
