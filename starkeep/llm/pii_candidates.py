"""Generate candidate PII spans and their format and context features using only Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.llm.texts import TEXT_KEY

PII_KINDS = ("email", "ip", "card", "phone")

# Context keywords suggest a PII kind; negative keywords suggest a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo|kontakt",
    "ip": "ip|ipv4|ipv6|address|host|client|server|login|adresse",
    "card": "card|visa|mastercard|amex|credit|debit|paid|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono|móvil",
}
NEGATIVE_KEYWORDS = (
    "order|invoice|tracking|parcel|isbn|ean|sku|serial|version|build|release|ticket|ref|"
    "reference|id|timestamp|total|price|rechnung|commande|pedido"
)


def luhn_sum(digits_sql: str) -> str:
    """Return SQL for the Luhn sum of a digit string. A valid number's sum is divisible by 10."""
    term_sql = "if(place % 2 = 0, ascii(digit) - 48, (ascii(digit) - 48) * 2 % 10 + int(digit > '4'))"
    terms_sql = (
        f"transform(split(reverse({digits_sql}), ''), (digit, place) -> {term_sql})"
    )
    return f"aggregate({terms_sql}, 0, (total, next) -> total + next)"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost matches are PII candidates.

    Matches that satisfy the SQL predicate `certain` are base spans. Patterns use possessive
    quantifiers and match only from the start of a run, which avoids quadratic time and stack
    overflows on long runs of letters or digits.
    """

    kind: str
    pattern: str
    certain: str = "false"


_AT = r"(?: ?[\[({] ?(?i:at) ?[\])}] ?| (?i:at) | ?@ ?)"
_DOT = r"(?: ?[\[({] ?(?i:dot|\.) ?[\])}] ?| (?i:dot) |\.)"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "has_only_octets = 1"
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "n_digits BETWEEN 14 AND 19 AND passes_luhn = 1",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "n_digits BETWEEN 10 AND 15"
    ),
    # Non-ASCII addresses, and addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        rf"(?<![\p{{L}}\d._%+-])[\p{{L}}\d._%+-]++{_AT}[\p{{L}}\d-]++(?:{_DOT}[\p{{L}}\d-]++)++",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?=:?:?\p{XDigit})\p{XDigit}{0,4}(?::\p{XDigit}{0,4}){2,7}(?!\w)",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]{1,3}(?:[\[(](?:\.|dot)[\])][0-9]{1,3}){3}"
    ),
    # Card and phone numbers that are adjacent to other numbers or use other separators.
    CandidateGenerator(
        "card", r"(?<![0-9])[0-9]{4}([ ./-]?)(?:[0-9]{4}\1){2}[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    ),
    CandidateGenerator(
        "phone", r"(?:\([0-9]{2,5}\)|(?<![0-9+])[0-9]{2})(?:[ ./-]?[0-9]){5,}+"
    ),
)


def _regexp_count_sql(pattern: str) -> str:
    return f"regexp_count(value, r'{pattern}')"


def _preceded_by_sql(keywords: str) -> str:
    return rf"lower(before) RLIKE r'(?U)\b(?:{keywords})\b'"


_CONTEXT_KEYWORD_CASES = " ".join(
    f"WHEN {PII_KINDS.index(kind)} THEN {_preceded_by_sql(CONTEXT_KEYWORDS[kind])}"
    for kind in CONTEXT_KEYWORDS
)

# SQL expressions over a span's `value`, its `digits`, and the text `before` and `after` it.
FEATURES = {
    "generator": "generator",
    "kind": "kind",
    "n_chars": "length(value)",
    "n_digits": "length(digits)",
    "n_groups": _regexp_count_sql("[0-9]+"),
    "n_dots": _regexp_count_sql(r"\."),
    "n_dashes": _regexp_count_sql("-"),
    "n_spaces": _regexp_count_sql(" "),
    "n_colons": _regexp_count_sql(":"),
    "n_brackets": _regexp_count_sql(r"[\[({]"),
    "first_digit": "ascii(digits) - 47",
    "first_group": "length(regexp_extract(value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(value), '[0-9]+', 0))",
    "passes_luhn": f"length(digits) BETWEEN 12 AND 19 AND {luhn_sum('digits')} % 10 = 0",
    "has_only_octets": "forall(regexp_extract_all(value, '[0-9]+', 0), n -> double(n) <= 255)",
    "has_at_sign": "contains(value, '@')",
    "has_spelled_dot": r"lower(value) RLIKE r'\bdot\b'",
    "has_double_colon": "contains(value, '::')",
    "has_common_domain": r"lower(value) RLIKE r'\b(?:com|org|net|edu|gov|info|io|uk|de|fr|es)$'",
    "holds_date": r"value RLIKE r'^((19|20)\d\d[./-][01]\d[./-]|\d\d?[./-]\d\d?[./-](19|20))'",
    "follows_cue": f"CASE kind {_CONTEXT_KEYWORD_CASES} END",
    "follows_counter_cue": _preceded_by_sql(NEGATIVE_KEYWORDS),
    "joins_left": r"before RLIKE r'(?:[\p{L}\d_/+]|\d[.,:-])\z'",
    "joins_right": r"after RLIKE r'^(?:[\p{L}\d_/]|[.,:-]\d)'",
    "is_amount": r"before RLIKE r'[$€£] ?\z' OR after RLIKE r'^ ?([€£]|(USD|EUR|kg|km)\b)'",
}

# Shorter matches cannot be PII of any kind.
_MIN_SPAN_LENGTH = 5


def candidates(texts_df: DataFrame) -> DataFrame:
    """Return candidate spans from all generators over `texts_df` (`TEXT_KEY`, `text`).

    Spans may overlap. Each has `start` and `end` offsets in code points, an `is_base` flag, and
    the `FEATURES` columns clamped to [0, 63].
    """
    has_digits = F.col("text").rlike("[0-9]").alias("has_digits")
    scans = F.array(*map(_find_matches, GENERATORS))
    scans_df = texts_df.select("*", has_digits).select(
        *TEXT_KEY, F.posexplode(scans).alias("generator", "scan")
    )
    matches_df = scans_df.select(
        *TEXT_KEY, "generator", F.inline(_add_match_context(F.col("scan")))
    )
    kind_indices = F.lit([PII_KINDS.index(generator.kind) for generator in GENERATORS])
    features_df = matches_df.withColumns(
        {
            "digits": F.regexp_replace("value", "[^0-9]", ""),
            "kind": F.get(kind_indices, "generator"),
        }
    ).select(*TEXT_KEY, "place", "gap", "length", *map(_feature_column, FEATURES))
    # Spark doesn't return match offsets, so derive them from a running sum of gap and match lengths.
    match_window = Window.partitionBy(*TEXT_KEY, "generator").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(match_window)
    is_base = F.get(
        F.array(*(F.expr(generator.certain) for generator in GENERATORS)), "generator"
    )
    return (
        features_df.distinct()
        .withColumn("end", end.cast("int"))
        .filter(F.col("length") >= _MIN_SPAN_LENGTH)
        .withColumns({"start": F.col("end") - F.col("length"), "is_base": is_base})
        .drop("place", "gap", "length")
    )


def _find_matches(generator: CandidateGenerator) -> Column:
    """Return a struct of the generator's matches and surrounding gaps, or null if none match."""
    may_match = F.lit(True) if generator.kind == "email" else F.col("has_digits")
    matches = F.regexp_extract_all("text", F.lit(generator.pattern), 0).alias("matches")
    gaps = F.split("text", generator.pattern).alias("gaps")
    return F.when(
        may_match & F.col("text").rlike(generator.pattern), F.struct(matches, gaps)
    )


def _add_match_context(scan: Column) -> Column:
    def build_match_struct(value: Column, index: Column) -> Column:
        before = F.get(scan.gaps, index)
        after = F.get(scan.gaps, index + 1)
        return F.struct(
            index.alias("place"),
            value.alias("value"),
            F.length(value).alias("length"),
            F.length(before).alias("gap"),
            F.substring(before, -32, 32).alias("before"),
            F.substring(after, 1, 8).alias("after"),
        )

    return F.transform(scan.matches, build_match_struct)


def _feature_column(name: str) -> Column:
    value = F.expr(f"greatest(0, least(int({FEATURES[name]}), 63))")
    is_needed = F.lit(name == "generator") | (F.col("length") >= _MIN_SPAN_LENGTH)
    return F.when(is_needed, value).alias(name)
