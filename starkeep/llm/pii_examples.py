"""Synthetic examples for training the PII detector when no labelled data is available.

Spark fills templates of common formats with random digits and letters, then gives each value a
PII, non-PII or neutral prefix. No real personal data is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm.pii_candidates import luhn_sum

# Placeholders: # is a digit, ^ a hex digit, ~ a letter, and a trailing ! a Luhn check digit.
# These templates are labelled as PII unless they follow a non-PII prefix.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~ [at] ~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~~.de",
        "~~~~~ at ~~~~ dot org",
        "~~~~## AT ~~~~~ DOT ~~",
        "~~~~ @ ~~~~~~.net",
        "~~~é@~~~~~.fr",
        "~~~~@~~ü~~~.~~",
    ),
    "ip": (
        "2^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
        "2^^^:^^^:^^::^^^^:^",
        "2001:^^^::#",
        "fe80::^^^:^^^^:^^^^:^^^^",
        "1##[.]##[.]#[.]1##",
        "##(dot)1##(dot)##(dot)#",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "###############!",
        "#### #### #### ###!",
        "####.####.####.###!",
        "####/####/####/###!",
    ),
    "phone": (
        "(###) ###-####",
        "+1 (###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0#.##.##.##.##",
        "0## #### ####",
        "(0##) ########",
        "0###/#######",
    ),
}
# Labelled as PII only when they follow a PII prefix.
_AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~~ at ~~~~~~.com", "~~~ at ~~~~.~~~~.org"),
    "card": ("4###########!", "3##############", "3### ###### #####"),
    "phone": (
        "##########",
        "0##########",
        "###-####",
        "### ### ###",
        "### ## ## ##",
        "#########",
    ),
}
# Hard negatives: never labelled as PII, and keyed by the PII kind they resemble.
_NON_PII_TEMPLATES = {
    "email": ("~~~~~ at ~~~.~~~~~~", "~~~~ at #.##", "~~~~~ @ ##.##", "~~ at ~~~~~.~~"),
    "ip": (
        "##:##:##",
        "#:##:##",
        "^^:^^:^#:^^:^^:^^",
        "#.#.####.#",
        "9##.###.#.##",
        "a#::b",
    ),
    "card": (
        "#####",
        "######",
        "978-#-###-#####-#",
        "######################",
        "#.################",
        "^^^^a################f^^^^^^",
        "^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^",
        "19## 19## 20##",
        "## ## ## ## ## ## ## ##",
        "# # # # # # # # # # # # # # # #",
    ),
    "phone": (
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/1#/20##",
        "19##-20##",
        "20##-0#-2# 1#:##",
        "$### ### ###",
        "#.###.###",
        "## ### ### €",
        "##.######",
        "+#.###",
        "+## ###",
        "1##.1##.##.##",
        "~~##########~",
    ),
}
_PII_PREFIXES = {
    "email": ("Email: ", "write to ", "contact ", "you can reach me under "),
    "ip": ("IP ", "from the address ", "client: ", "last login from "),
    "card": ("card ", "Visa: ", "credit card number ", "paid with "),
    "phone": ("Tel. ", "call us on ", "Phone: ", "my mobile is "),
}
_NON_PII_PREFIXES = (
    "order no. ",
    "Invoice #",
    "tracking number ",
    "serial ",
    "version ",
)
_NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "it was\n",
    "see (",
    'says "',
    "done. ",
    "wow$$$ ",
    "a | ",
)
_SUFFIXES = ("", ".", " and so on", ", which", ") today", "\nNext", "!! ", "%%% ", '" ')


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate `n_examples` rows of `doc_id`, `text` and labelled PII `spans` (kind, start, end)."""

    def random_index(salt: Column | int, n_choices: Column | int) -> Column:
        return F.pmod(F.hash(F.lit(seed), "doc_id", F.lit(salt)), F.lit(n_choices))

    def random_choice(salt: int, choices: Column) -> Column:
        return F.get(choices, random_index(-salt, F.size(choices)))

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabets = {
            "#": "0123456789",
            "^": "0123456789abcdef",
            "~": "abcdefghijklmnopqrstuvwxyz",
        }
        result = char
        for placeholder, alphabet in alphabets.items():
            random_char = F.substring(
                F.lit(alphabet), random_index(position, len(alphabet)) + 1, 1
            )
            result = F.when(char == placeholder, random_char).otherwise(result)
        return result

    # A value is labelled as PII if its template score plus its prefix score is positive.
    scored_templates = [
        [kind, str(score), template]
        for score, templates_by_kind in (
            (1, _UNAMBIGUOUS_TEMPLATES),
            (0, _AMBIGUOUS_TEMPLATES),
            (-1, _NON_PII_TEMPLATES),
        )
        for kind, templates in templates_by_kind.items()
        for template in templates
    ]
    pii_prefix_map = F.map_from_arrays(
        F.lit(list(_PII_PREFIXES)), F.lit(list(map(list, _PII_PREFIXES.values())))
    )
    prefix_groups = F.array(
        F.lit(list(_NON_PII_PREFIXES)),
        F.lit(list(_NEUTRAL_PREFIXES)),
        pii_prefix_map[F.col("format")[0]],
    )
    samples_df = (
        spark.range(n_examples)
        .toDF("doc_id")
        .withColumns(
            {
                "format": random_choice(1, F.lit(scored_templates)),
                "opening_says": random_index(-2, 3) - 1,
            }
        )
        .select(
            "doc_id",
            F.col("format")[0].alias("kind"),
            (F.col("format")[1].cast("int") + F.col("opening_says") > 0).alias(
                "is_personal"
            ),
            random_choice(3, F.get(prefix_groups, F.col("opening_says") + 1)).alias(
                "opening"
            ),
            F.array_join(
                F.transform(F.split(F.col("format")[2], ""), fill_placeholder), ""
            ).alias("value"),
        )
    )
    partial_sum_sql = luhn_sum("concat(regexp_replace(value, '[^0-9]', ''), '0')")
    check_digit = F.expr(f"string(pmod(-{partial_sum_sql}, 10))")
    value = F.replace("value", F.lit("!"), check_digit)
    start = F.length("opening")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return samples_df.select(
        "doc_id",
        F.concat("opening", value, random_choice(4, F.lit(list(_SUFFIXES)))).alias(
            "text"
        ),
        F.array_repeat(span, F.col("is_personal").cast("int")).alias("spans"),
    )
