"""Entity resolution: group customer ids into companies and build a golden record for each.

Ids are compared on all their historical names and locations. Agreements are weighted following
Fellegi and Sunter (1969), using two probabilities that are both estimated from the data:

* m: how often records of the same company agree on a rule, estimated from the first and last
  record of each id, whether or not it was renamed or moved in between;
* u: how often unrelated ids agree by chance, estimated from value frequencies.

Ids that agree share a match key, so each key is scored once and no candidate pairs are generated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.dates import date_key
from starkeep.functions.logic import decode, first_matching_label
from starkeep.functions.text import match_form, null_if_empty
from starkeep.operators.components import find_connected_components, links_by_shared_key
from starkeep.operators.dimension import START
from starkeep.operators.similarity import near_duplicates
from starkeep.operators.skew import spread_join
from starkeep.plans import extracts
from starkeep.plans.model import CUSTOMERS, Tables
from starkeep.plans.warehouse import Warehouse
from starkeep.session import run_concurrently
from starkeep.sources.scratch import materialize

# Match rules, strongest first. Each pairs an identity feature with a location feature.
# The stem is the first word of a name, which often survives a rename. Pairing it with only the
# country would produce too many false matches.
MATCH_RULES = {
    "name_and_city": ("name", "city"),
    "name_and_country": ("name", "country"),
    "stem_and_city": ("stem", "city"),
    "contact_and_street": ("contact", "street"),
}
# The warehouse keeps no contact history, so this agreement rate is assumed to be 50%.
DEFAULT_AGREEMENT_RATES = {"contact_and_street": 0.5}

# Golden record columns that are selected together during survivorship.
ATTRIBUTE_GROUPS = (
    ("customer_name",),
    ("customer_city", "customer_country"),
    ("contact_name", "contact_street"),
)

_MATCH_KEY = ("rule", "who", "place")


@dataclass(frozen=True)
class MatchModel:
    """The id count and, per rule, the fraction of companies for which it is the strongest match."""

    ids: int
    agreement: dict[str, float]


def resolve_identities(
    source: Tables,
    warehouse: Warehouse,
    extract_date: int,
    duplicates_per_id: float = 0.1,
    min_probability: float = 0.8,
) -> DataFrame:
    """Group all known customer ids into companies and return each id with its golden record.

    Writes `customer_identities` (id, `master_id`, `group_size`) and `company_records`.
    `duplicates_per_id` is the prior estimate of how many other ids belong to an id's company.
    """
    records = materialize(
        get_known_records(source, warehouse, extract_date), "customer-records"
    )
    groups = match_ids(records, duplicates_per_id, min_probability)
    groups = warehouse.table("customer_identities").replace(groups)
    golden_records = warehouse.table("company_records").replace(
        build_golden_records(records, groups)
    )
    return spread_join(groups, golden_records, ["master_id"], "left")


def get_known_records(
    source: Tables, warehouse: Tables, extract_date: int
) -> DataFrame:
    """Return the distinct records of each id with their `first_seen` and `last_seen` dates."""
    dim = warehouse["dim_customers"]
    versions = dim.select(*CUSTOMERS.source_columns, F.col(START).alias("day"))
    snapshots = source["customer_snapshots"].select(
        *extracts.customer_columns(), date_key("snapshot_date").alias("day")
    )
    extract = source["src_customers"].select(
        *extracts.customer_columns(),
        "contact_name",
        F.col("street").alias("contact_street"),
        F.lit(extract_date).alias("day"),
    )
    observations = extract.unionByName(
        versions.unionByName(snapshots), allowMissingColumns=True
    )
    return (
        observations.filter(F.isnotnull("customer_id"))
        .groupBy(*observations.drop("day").columns)
        .agg(F.min("day").alias("first_seen"), F.max("day").alias("last_seen"))
    )


def fit_match_model(records: DataFrame) -> MatchModel:
    """Estimate agreement rates by comparing the first and last record of each id."""
    feature_columns = ("name", "stem", "city", "country")
    first_and_last = (
        _extract_features(records)
        .groupBy("customer_id")
        .agg(
            F.min(F.struct(F.col("first_seen").alias("day"), *feature_columns)).alias(
                "first"
            ),
            F.max(F.struct(F.col("last_seen").alias("day"), *feature_columns)).alias(
                "last"
            ),
        )
    )

    def is_unchanged(field: str) -> Column:
        return F.col("first")[field] == F.col("last")[field]

    rules_to_fit = {
        rule: pair
        for rule, pair in MATCH_RULES.items()
        if rule not in DEFAULT_AGREEMENT_RATES
    }
    outcomes = {"seen_once": is_unchanged("day")}
    outcomes.update(
        {
            rule: is_unchanged(identity) & is_unchanged(location)
            for rule, (identity, location) in rules_to_fit.items()
        }
    )
    counts = dict(
        first_and_last.groupBy(first_matching_label(outcomes, otherwise="nothing_kept"))
        .count()
        .collect()
    )
    id_count = sum(counts.values())
    ids_with_history = id_count - counts.get("seen_once", 0)
    # Laplace smoothing keeps the rates usable when there is little or no history.
    rates = {
        rule: (counts.get(rule, 0) + 1) / (ids_with_history + len(outcomes))
        for rule in rules_to_fit
    }
    return MatchModel(id_count, {**rates, **DEFAULT_AGREEMENT_RATES})


def match_ids(
    records: DataFrame, duplicates_per_id: float = 0.1, min_probability: float = 0.8
) -> DataFrame:
    """Return each id from `get_known_records` with its company's `master_id` and `group_size`."""
    model, match_keys = run_concurrently(
        records.sparkSession,
        lambda: fit_match_model(records),
        lambda: _build_match_keys(_extract_features(records)),
    )
    shared_keys = (
        match_keys.groupBy(*_MATCH_KEY)
        .agg(F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    shared_keys = materialize(shared_keys, "shared-keys")
    identity_counts, location_counts = run_concurrently(
        records.sparkSession,
        lambda: _count_unrelated_ids(shared_keys, match_keys, "who"),
        lambda: _count_unrelated_ids(shared_keys, match_keys, "place"),
    )
    # Estimate how many other ids share an id's key because they belong to the same company, and
    # how many share it by chance.
    true_matches = duplicates_per_id * decode("rule", model.agreement)
    chance_matches = F.col("who_holders") * F.col("place_holders") / max(model.ids, 1)
    accepted_keys = identity_counts.join(location_counts, list(_MATCH_KEY)).filter(
        true_matches >= min_probability * (true_matches + chance_matches)
    )
    members = spread_join(
        match_keys,
        materialize(accepted_keys.select(*_MATCH_KEY), "convincing"),
        _MATCH_KEY,
    )
    edges = links_by_shared_key(
        materialize(members, "members"), "customer_id", _MATCH_KEY
    )
    return find_connected_components(records.select("customer_id"), edges)


def build_golden_records(records: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one golden record per `master_id`.

    For each attribute group, every id votes for its latest value. The most frequent value wins,
    with ties broken by recency. Complete values always take priority over those with null columns.
    """
    columns = [name for attributes in ATTRIBUTE_GROUPS for name in attributes]

    def build_candidate(index: int, attributes: tuple[str, ...]) -> Column:
        trimmed = {name: null_if_empty(F.trim(name)) for name in attributes}
        fields = (
            trimmed.get(name, F.lit(None).cast("string")).alias(name)
            for name in columns
        )
        non_null_count = sum(
            column.isNotNull().cast("int") for column in trimmed.values()
        )
        return F.struct(
            F.lit(index).alias("part"),
            non_null_count.alias("filled"),
            F.struct(*fields).alias("value"),
        )

    candidates = F.inline(
        F.array(
            *(
                build_candidate(index, attributes)
                for index, attributes in enumerate(ATTRIBUTE_GROUPS)
            )
        )
    )
    votes = (
        records.select("customer_id", "last_seen", candidates)
        .filter(F.col("filled") > 0)
        .groupBy("customer_id", "part")
        .agg(F.max(F.struct("filled", "last_seen", "value")).alias("vote"))
        .join(groups, "customer_id")
        .groupBy("master_id", "part", "vote.filled", "vote.value")
        .agg(F.count("*").alias("votes"), F.max("vote.last_seen").alias("last_seen"))
    )
    priority = F.struct("filled", "votes", "last_seen", "value")
    golden_columns = [
        F.max(F.when(F.col("part") == index, priority))["value"][name].alias(name)
        for index, attributes in enumerate(ATTRIBUTE_GROUPS)
        for name in attributes
    ]
    return votes.groupBy("master_id").agg(*golden_columns)


def _extract_features(records: DataFrame) -> DataFrame:
    return records.select(
        "customer_id",
        "first_seen",
        "last_seen",
        match_form("customer_name").alias("name"),
        F.substring_index(match_form("customer_name"), " ", 1).alias("stem"),
        match_form("customer_city").alias("city"),
        match_form("customer_country").alias("country"),
        match_form("contact_name").alias("contact"),
        match_form("contact_street").alias("street"),
    )


def _build_match_keys(features: DataFrame) -> DataFrame:
    """Return each id's distinct match keys (`rule`, `who`, `place`), with the values hashed.

    When two names in a city differ only by typos, ids with one name also get the other's key.
    """
    keys = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.col(identity).alias("who"),
            F.col(location).alias("place"),
        )
        for rule, (identity, location) in MATCH_RULES.items()
    ]
    exact_keys = features.select("customer_id", F.inline(F.array(*keys))).dropna()
    similar_names = near_duplicates(features, ["city"], "name")
    # Require a minimum length per edit, since two edits can turn any very short name into another.
    name_variants = similar_names.filter(F.length("text_a") > 4 * F.col("edits")).drop(
        "edits"
    )
    name_variants = materialize(name_variants.toDF("city", "who", "name"), "spellings")
    customer_names = features.select("customer_id", "city", "name")
    fuzzy_keys = spread_join(customer_names, name_variants, ["city", "name"])
    fuzzy_keys = fuzzy_keys.select("customer_id", F.lit("name_and_city"), "who", "city")
    hashed_columns = {name: F.xxhash64(name) for name in ("who", "place")}
    return materialize(
        exact_keys.union(fuzzy_keys).withColumns(hashed_columns).distinct(), "claims"
    )


def _count_unrelated_ids(
    shared_keys: DataFrame, match_keys: DataFrame, column: str
) -> DataFrame:
    """Estimate `<column>_holders` per shared key: the number of unrelated ids with the same value.

    Counts the ids that have the value but not the full key, minus one that may be the same company
    after a move. If none remain, falls back to the rule's fraction of values that recur this way.
    """
    value_columns = ["rule", column]
    key_hash = F.xxhash64(*_MATCH_KEY)
    id_count = F.count_distinct("customer_id")
    is_recurring = (id_count > 1) & (F.min(key_hash) != F.max(key_hash))
    value_counts = match_keys.groupBy(*value_columns).agg(
        id_count.alias("holders"), is_recurring.alias("recurs")
    )
    value_counts = materialize(value_counts, "holders")
    recurrence_rate = (F.count_if("recurs") + 1) / (F.count("*") + 2)
    rule_rates = F.broadcast(
        value_counts.groupBy("rule").agg(recurrence_rate.alias("rate"))
    )
    unrelated_count = F.greatest(F.col("holders") - F.col("ids") - 1, "rate")
    key_stats = spread_join(
        shared_keys, value_counts.filter(F.col("holders") > 1), value_columns
    ).join(rule_rates, "rule")
    return key_stats.select(*_MATCH_KEY, unrelated_count.alias(f"{column}_holders"))
