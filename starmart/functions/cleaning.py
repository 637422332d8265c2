"""Data cleaning expressions, returned as SQL strings so they can be used in catalog view definitions."""

# Any character that is neither a Unicode letter nor a digit ends a word.
_WORD_BREAK = r"([^\pL\pN])"


def normalize_label(column: str) -> str:
    """Trim and lowercase a status or type label."""
    return f"lower(trim({column}))"


def title_case(column: str) -> str:
    """Capitalise each alphanumeric sequence: ``d'almir-SUL`` becomes ``D'Almir-Sul``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted after every word break.
    """
    spaced_sql = f"regexp_replace({column}, r'{_WORD_BREAK}', '$1 ')"
    return f"regexp_replace(initcap({spaced_sql}), r'{_WORD_BREAK} ', '$1')"


def strict_cast(column: str, data_type: str) -> str:
    """Cast a column, failing the job on invalid values regardless of the session's ANSI mode."""
    error_sql = f"raise_error(concat('{column} is not a valid {data_type}: ', CAST({column} AS STRING)))"
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce(try_cast({column} AS {data_type}), {error_sql}) END"


def parse_integer(column: str) -> str:
    """Parse a string as an integer, ignoring surrounding spaces and leading zeros; ``4.0`` is an error."""
    return strict_cast(column, "INT")


def round_to_cents(column: str) -> str:
    """Round an amount to cents, with ties rounded away from zero."""
    return strict_cast(column, "DECIMAL(12,2)")
