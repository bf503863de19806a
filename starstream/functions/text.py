"""SQL expressions for string literals, string predicates, UTF-8 decoding and conditionals."""

from collections.abc import Iterable

WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"


def quote(value: str) -> str:
    """Quote ``value`` as a SQL string literal, escaping Spark's ``${variable}`` substitution."""
    escaped = value.replace("\\", r"\\").replace("'", r"\'").replace("${", r"$\{")
    return f"'{escaped}'"


def is_one_of(text: str, values: Iterable[str]) -> str:
    """Check whether ``text`` exactly matches one of ``values``; false for null."""
    return f"coalesce({text} IN ({', '.join(map(quote, values))}), false)"


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty, whitespace or a null marker (``None``, ``NULL``)."""
    return rf"coalesce({text} RLIKE r'(?i)^{WHITESPACE_PATTERN}(none|null)?{WHITESPACE_PATTERN}\z', true)"


def first_non_empty(text: str, fallback: str) -> str:
    """Return ``text``, or ``fallback`` if it is null or empty."""
    return f"IF({text} != '', {text}, {fallback})"


def strict_utf8(binary: str) -> str:
    """Decode bytes as UTF-8; null if they are invalid."""
    return f"try_validate_utf8(CAST({binary} AS STRING))"


def lossy_utf8(binary: str) -> str:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return f"make_valid_utf8(CAST({binary} AS STRING))"


def case_when(cases: Iterable[tuple[str, str]], default: str = "NULL") -> str:
    """Build a CASE expression from (condition, value) pairs, evaluated in order."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {default} END" if branches else default


def all_matches(cases: Iterable[tuple[str, str]]) -> str:
    """Build an array of the values of all matching (condition, value) pairs, in order."""
    entries = ", ".join(f"IF({condition}, {value}, NULL)" for condition, value in cases)
    return f"filter(array({entries}), entry -> entry IS NOT NULL)"


def bind(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
