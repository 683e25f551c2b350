"""High-confidence PII patterns, and looser patterns that only generate candidates.

Possessive quantifiers and anchored starts prevent quadratic backtracking and deep recursion on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from keepline.llm.support.expressions import let, find_matches


class Pattern(NamedTuple):
    """A PII pattern. ``regex`` runs only if the cheaper ``needs`` prefilter matches; ``check`` validates each match."""

    kind: str
    regex: str
    needs: str
    check: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string passes the Luhn checksum used by payment cards."""
    addends = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0),
        lambda digit, i: F.when(
            i % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    return (
        F.aggregate(addends, F.lit(0), lambda acc, digit: acc + digit.cast("int")) % 10
        == 0
    )


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda digits: F.length(digits).between(16, 19) & passes_luhn(digits),
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(8, 15)


_DIGIT = "[0-9]"
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_LEFT_BOUNDARY = "(?<![0-9A-Za-z])"
_RIGHT_BOUNDARY = "(?![0-9A-Za-z])"
_AT = r"(?: at | ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"

HIGH_CONFIDENCE_PATTERNS = (
    Pattern(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGIT, _is_ip),
    Pattern("card", "[0-9](?:[ -]?[0-9])++", _DIGIT, _is_card),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", _DIGIT, _is_phone),
)

# Intentionally permissive and overlapping: the same text may yield several candidates with different boundaries.
CANDIDATE_PATTERNS = (
    Pattern(
        "number",
        rf"{_LEFT_BOUNDARY}\+?\(?[0-9][0-9 ()./-]{{5,38}}[0-9]{_RIGHT_BOUNDARY}",
        _DIGIT,
    ),
    Pattern(
        "number",
        rf"(?<![0-9A-Za-z./-])[0-9][0-9./-]{{4,28}}[0-9]{_RIGHT_BOUNDARY}",
        _DIGIT,
    ),
    Pattern(
        "number",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,5}\) ?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        _DIGIT,
    ),
    Pattern(
        "account",
        rf"{_LEFT_BOUNDARY}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{1,7}}(?: ?[0-9]{{1,3}})?{_RIGHT_BOUNDARY}",
        _DIGIT,
    ),
    Pattern(
        "device",
        rf"(?<![0-9A-Za-z:])[0-9A-Fa-f]{{1,4}}(?:::?[0-9A-Fa-f]{{1,4}}){{2,7}}{_RIGHT_BOUNDARY}",
        _DIGIT,
    ),
    Pattern(
        "address",
        rf"(?<![0-9A-Za-z.-])[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}{{1,20}}+){{1,3}}",
        _DIGIT,
    ),
    Pattern("secret", "(?<![0-9A-Za-z_+/-])[0-9A-Za-z_+/-]{16,}+", "[0-9]|[A-Z]{4}"),
    Pattern("secret", r"""(?<=[=:] ?["']?)[^\s"'=:,;][^\s"',;]{5,}+""", "[=:]"),
    Pattern(
        "spelled_email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{2,63}}+){{1,4}}",
        r" dot |[\[(]at[\])]",
    ),
)


def find_all(text: Column, patterns: tuple[Pattern, ...]) -> Column:
    """Return each pattern's matches that pass its check, tagged with the ``pattern`` index and ``kind``."""
    prefilters = list(dict.fromkeys(pattern.needs for pattern in patterns))

    def match_pattern(idx: int, pattern: Pattern, prefilter_hits: Column) -> Column:
        matches = find_matches(text, F.lit(pattern.regex))
        if pattern.check:
            matches = F.filter(matches, lambda match: pattern.check(match["value"]))
        tagged = F.transform(
            matches,
            lambda match: match.withField("pattern", F.lit(idx)).withField(
                "kind", F.lit(pattern.kind)
            ),
        )
        return F.when(
            prefilter_hits[prefilters.index(pattern.needs)], tagged
        ).otherwise(F.array())

    return let(
        F.array(*map(text.rlike, prefilters)),
        lambda prefilter_hits: F.concat(
            *(
                match_pattern(idx, pattern, prefilter_hits)
                for idx, pattern in enumerate(patterns)
            )
        ),
    )
