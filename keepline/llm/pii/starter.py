"""Default PII classifier, trained on common formats, for use when no labelled spans are available.

Labelled PII is sensitive and rarely available, so the training data is synthetic: random values in
the formats below, prefixed with typical context keywords and surrounded by random filler words.
"""

import random
import re
import string
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.literals import create_literal_df
from keepline.llm.pii.classifier import SpanClassifier, fit_classifier
from keepline.llm.support.frames import materialize_with_conf

EXAMPLES_PER_FAMILY = 300

# Template syntax: <d3> expands to three digits, <h8-12> to eight to twelve hex digits, and so on.
# A trailing <L> expands to the Luhn check digit. Alternatives are separated by "|".
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "c": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%&*?@_",
}
_DATE_TEMPLATES = (
    "19<d2>-0<d1>-1<d1>|20<d2>-0<d1>-2<d1>|0<d1>/1<d1>/19<d2>|2<d1>.0<d1>.20<d2>"
)
_OBFUSCATED_EMAIL_TEMPLATES = "|".join(
    f"<l3-9>{local_suffix}{at}<l4-9>{dot}{tld}"
    for local_suffix in ("", ".<l3-8>", "<d2>")
    for at, dot in (
        (" at ", " dot "),
        (" [at] ", " [dot] "),
        ("(at)", "."),
        ("[at]", "[dot]"),
    )
    for tld in ("com", "org", "net", "de")
)

# Each template family is a pair of (context prefixes, value templates).
PII_TEMPLATES = (
    (
        "|phone: |call |tel. ",
        "(<d3>) <d3>-<d4>|<d3>-<d3>-<d4>|<d3>.<d3>.<d4>|+<d1-2> (<d3>) <d3>-<d4>",
    ),
    (
        "phone: |Call me on |mobile |Telefon |fax ",
        "<d10>|<d3> <d3> <d4>|0<d2-4> <d6-8>|<d3>-<d4>|0<d1> <d2> <d2> <d2> <d2>",
    ),
    ("|SSN: |social security number ", "<d3>-<d2>-<d4>"),
    ("SSN |passport no. |tax id: |account number |licence ", "<d8-12>|<d2>-<d7>"),
    (
        "|card |Amex: ",
        "3<d13><L>|4<d14><L>|5<d14><L>|3<d3> <d6> <d4><L>|4<d3>-<d4>-<d4>-<d3><L>",
    ),
    ("born |born on |DOB: |date of birth ", _DATE_TEMPLATES),
    (
        "|IBAN |account: ",
        "<u2><d20>|<u2><d2> <d4> <d4> <d4> <d4> <d2>|<u2><d2><u4><d10-14>|<u2><d2> <u4> <d4> <d4> <d2>",
    ),
    (
        "|MAC |from ",
        "<h2>:<h2>:<h2>:<h2>:<h2>:<h2>|2001:<h3>::<h4>:<h3>:<h4>|<h4>:<h4>:<h4>:<h1>:<h4>:<h4>:<h3>:<h4>",
    ),
    (
        "|lives at |address: ",
        "|".join(
            f"<d1-4> <u1><l3-9> {street_type}"
            for street_type in ("Street", "St", "Avenue", "Road", "Lane")
        ),
    ),
    ("||key: ", "AKIA<c16>|AKIA<u16>|ghp_<a36>|sk-<a32-48>|AIza<a35>|xoxb-<d11>-<a24>"),
    (
        'token = "|api_key=|secret: |Bearer |access_token="',
        "<h32>|<h40>|<h64>|<a20-44>",
    ),
    (
        "password=|password: |pwd=|PASSWORD = '|passphrase: ",
        "<p6-20>|<h8-24>|<l5-9><d1-4>|<u1><l5-9><d2>!",
    ),
    ("|mail |write to ", _OBFUSCATED_EMAIL_TEMPLATES),
)
NON_PII_TEMPLATES = (
    (
        "|on |updated |since ",
        _DATE_TEMPLATES + "|19<d2>-20<d2>|20<d2>-0<d1>-1<d1> 1<d1>",
    ),
    (
        "||order |invoice no. |serial |ticket ",
        "<d6-12>|<d13-20>|<d4>-<d5-8>|<u2><d6>|<u2><d2><c4>",
    ),
    ("|ISBN ", "978-<d1>-<d3>-<d5>-<d1>|<d1>-<d3>-<d5>-<d1>"),
    (
        "|version |total |page ",
        "<d1>.<d2>.<d3-4>|<d3-6>.<d2>|<d1>.<d5-9>|<d3>-<d3>|<d1-3> <d3> <d3>|<d3>.<d3>.<d3>.<d3>",
    ),
    (
        "",
        "<d1> <d1> <d1> <d1>|<d2> <d2> <d2> <d2>|20<d2> 20<d2> 20<d2>|<d4> <d4> <d4> <d4>|<d1>.<d1>.<d1>.<d1>.<d1>",
    ),
    ("", "<d16> <d2>.<d3>.<d2>.<d3>|<d2>.<d2>.<d3>.<d3> <d16>|<d8> <d20>|<d21-40>"),
    ("|at ", "1<d1>:<d2>:<d2>|<d1>:<d1>:<d1>|<d2>:<d2>:<d2>:<d2>"),
    (
        "|chapter |in ",
        "<d1-4> <u1><l1-9>|<d1-4> <u1><l2-9> <u1><l2-9>|<d1-2> <u1><l2-5> <u1><l2-9> <u1><l2-9>",
    ),
    ("|commit |sha1: |checksum=|id=", "<h32>|<h40>|<h64>|<h8>-<h4>-<h4>-<h4>-<h12>"),
    (
        "1 |the 2 |key 3 of |4. ",
        "<l16-34>|<u1><l15-30>|<u16-30>|<l6-9>-<l4-8>-<l5-9>|<l4-8>_<l6-9>_<l5-9>|<l5><u1><l6><u1><l6>",
    ),
    (
        'name=|note: |color = "|width=|Subject: |status: ',
        "<l6-14>|<u1><l5-12>|<d6-8>|<l4-8><d2>|<l3-6>_<l3-6>|<l6-9>.",
    ),
    ("http:|https:", "//<l5-9>.org/<l4-12>/<d2-6>|//www.<l5-9>.com/<l8-20>"),
    (
        "the dot |a dot ",
        "<l3-8> at <l3-8> dot <l4-9>|<l3-8> at <l3-8>.<u1><l3-8>|<l3-8> at <d1-2>.<d2>",
    ),
)


def _value(templates: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    value = re.sub(
        r"<([a-z])(\d+)(?:-(\d+))?>",
        expand_placeholder,
        rng.choice(templates.split("|")),
    )
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[0::2]) + sum(
        digits[1::2]
    )
    return value.replace("<L>", str(-luhn_sum % 10))


def generate_synthetic_examples(
    spark: SparkSession, seed: int = 0, examples_per_family: int = EXAMPLES_PER_FAMILY
) -> DataFrame:
    """Generate labelled ``text`` and ``spans`` rows. Some contain two adjacent values to simulate lists."""
    rng = random.Random(seed)
    families = [
        (family, family in PII_TEMPLATES)
        for family in PII_TEMPLATES + NON_PII_TEMPLATES
    ]
    rows = []
    for primary_family in families * examples_per_family:
        text = _value("<l2-9> <l2-9> |<l2-9>. |<u1><l2-9>, <l1-4> |", rng)
        spans = []
        for (prefixes, templates), is_pii in [
            primary_family,
            *rng.choices(families, k=rng.random() < 0.2),
        ]:
            text += rng.choice(prefixes.split("|"))
            value = _value(templates, rng)
            spans += [{"start": len(text), "end": len(text) + len(value)}] * is_pii
            text += f"{value} "
        rows.append((text + _value("<l2-9> <l2-9>.", rng), spans))
    return create_literal_df(
        spark, rows, "text string, spans array<struct<start:int, end:int>>"
    )


@cache
def starter_classifier(spark: SparkSession) -> SpanClassifier:
    """Fit the default classifier. It does not depend on any corpus, so it is cached per session."""
    return fit_classifier(materialize_with_conf(generate_synthetic_examples(spark)))
