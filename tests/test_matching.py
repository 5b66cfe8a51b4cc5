"""Test fuzzy matching and ID linking against brute force, and the match model on held-out IDs."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starkeep import Source
from starkeep.operators import similarity
from starkeep.operators.components import find_connected_components
from starkeep.plans import duplicates, identities
from tests.support import assert_rows, get_data_folder, table


@cache
def edit_distance(one, other):
    costs = list(range(len(other) + 1))
    for row, char in enumerate(one, start=1):
        prev_costs, costs = costs, [row]
        for column, other_char in enumerate(other):
            substitution_cost = prev_costs[column] + (char != other_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def normalize_for_matching(text, max_length=None):
    return (text or "")[:max_length].strip(" ").lower()


@pytest.fixture(params=["sf0.01", "awkward"])
def customers(request, spark, awkward_folder):
    folder = (
        awkward_folder if request.param == "awkward" else get_data_folder(request.param)
    )
    return Source(spark, folder)["src_customers"]


def key_by_customer_id(customers):
    rows = customers.filter(F.isnotnull("customer_id")).collect()
    return [(row.customer_id[:5].ljust(5), row) for row in rows]


@pytest.mark.parametrize(("crowded", "max_edits"), [(1000, 2), (6, 2), (1, 2), (6, 1)])
def test_both_near_duplicate_strategies_match_brute_force(
    spark, monkeypatch, crowded, max_edits
):
    monkeypatch.setattr(similarity, "CROWDED", crowded)
    rng = random.Random(crowded)
    # Synthetic names, mutated by random insertions, deletions and substitutions.
    texts = ["", "a", "山茶", "green tea house ltd", "łódź 🌿 café"]
    for _ in range(120):
        text = rng.choice(texts)
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *"aez ł🌿\n"])
        num_deleted = rng.randrange(2)
        texts.append(text[:position] + inserted + text[position + num_deleted :])
    rows = [(rng.randrange(2), text) for text in texts]

    expected = [
        (left_block, left, right, edit_distance(left, right))
        for (left_block, left), (right_block, right) in combinations(
            sorted(set(rows)), 2
        )
        if left_block == right_block and edit_distance(left, right) <= max_edits
    ]
    input_df = table(spark, "shelf int, name string", [*rows, (None, "a"), (0, None)])
    assert_rows(
        similarity.near_duplicates(input_df, ["shelf"], "name", max_edits), expected
    )


def test_long_common_prefix_needs_no_deletion_variants(spark, monkeypatch):
    monkeypatch.delattr(similarity, "_deletion_variants")
    rng = random.Random(0)
    prefix = "general trading " * 5
    names = [prefix + "".join(rng.sample("bcfhjkmopqsuvwxyz", 7)) for _ in range(3000)]
    mistyped = names[0][1:-1]
    input_df = table(
        spark, "shelf int, name string", [(0, name) for name in [*names, mistyped]]
    )
    matches = similarity.near_duplicates(input_df, ["shelf"], "name").collect()
    assert (0, mistyped, names[0], 2) in matches


def test_similar_customers_match_brute_force(customers):
    customers_by_city = defaultdict(set)
    for id_, row in key_by_customer_id(customers):
        name = normalize_for_matching(row.company_name, 100)
        city = normalize_for_matching(row.city, 100)
        if name and city:
            customers_by_city[city].add((id_, name))
    distances = defaultdict(list)
    for members in customers_by_city.values():
        for (left_id, name), (right_id, other_name) in combinations(sorted(members), 2):
            if left_id != right_id and abs(len(name) - len(other_name)) <= 2:
                distances[left_id, right_id].append(edit_distance(name, other_name))
    expected = [
        (*pair, min(edits)) for pair, edits in distances.items() if min(edits) <= 2
    ]
    assert expected
    assert_rows(duplicates.find_similar_customers(customers), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1400)]
    edges = [*chain, *star, (2000, 2000), (2001, 2002), (2002, 2001)]
    nodes = {node for edge in edges for node in edge} | {3000}
    nodes_df = table(spark, "id int", zip(nodes))
    components_df = find_connected_components(
        nodes_df, table(spark, "a int, b int", edges)
    )
    assert_rows(components_df, reference_connected_components(nodes, edges))


def test_linked_ids_match_reference_components(customers, any_size):
    ids_by_match_key = defaultdict(list)
    for id_, row in key_by_customer_id(customers):
        for pair in duplicates.MATCH_COLUMN_PAIRS:
            values = tuple(normalize_for_matching(row[name]) for name in pair)
            if all(values):
                ids_by_match_key[pair, values].append(id_)
    edges = [(ids[0], id_) for ids in ids_by_match_key.values() for id_ in ids]
    expected = reference_connected_components(
        {id_ for id_, _ in key_by_customer_id(customers)}, edges
    )
    assert_rows(duplicates.link_customer_ids(customers), expected)


@pytest.fixture(scope="module")
def records(spark):
    tables = Source(spark, get_data_folder("sf0.01"))
    return identities.get_known_records(tables, tables, 19991201).cache()


def test_match_model_learns_rename_and_relocation_rates(spark):
    second_versions = {
        "stays": ("OAK FOODS ", "Oslo", "Norway"),
        "stays too": ("Oak Foods", "Oslo", None),
        "moves": ("Oak Foods", "Bergen", "Norway"),
        "is renamed": ("Oak Stores", "Oslo", "Norway"),
        "starts anew": ("Elm Foods", "Oslo", "Norway"),
    }
    rows = [
        (id_, "Oak Foods", "Oslo", "Norway", 1)
        for id_ in [*second_versions, "is seen once"]
    ]
    rows += [(id_, *record, 2) for id_, record in second_versions.items()]
    versions = [(key, *row, None, 0) for key, row in enumerate(rows)]
    tables = {
        name: table(spark, name) for name in ("src_customers", "customer_snapshots")
    }
    tables["dim_customers"] = table(spark, "dim_customers", versions)

    model = identities.fit_match_model(identities.get_known_records(tables, tables, 3))
    assert model.ids == 6
    assert list(model.agreement.values()) == pytest.approx([3 / 9, 2 / 9, 2 / 9, 0.5])


def test_held_out_records_match_their_original_customer(records):
    # Give 10% of the customers a new ID in the extract to simulate re-registration.
    held_out = (F.col("first_seen") == 19991201) & (F.crc32("customer_id") % 10 == 0)
    new_id = F.when(held_out, F.concat("customer_id", F.lit("*"))).otherwise(
        F.col("customer_id")
    )
    groups = identities.match_ids(records.withColumn("customer_id", new_id)).collect()
    masters = {row.customer_id: row.master_id for row in groups}
    hits = [
        masters[id_] == masters[id_[:5]]
        for id_ in masters
        if id_[5:] and id_[:5] in masters
    ]
    assert len(hits) > 80
    assert sum(hits) / len(hits) > 0.85
    assert len(set(masters.values())) > 0.75 * len(masters)


def test_identity_resolution_links_renames_and_typos_but_not_common_names(
    spark, warehouse
):
    def word(seed):
        return "".join(random.Random(seed).choices("abcdefghiklmnoprstu", k=9))

    # Synthetic companies: many unrelated ones, a name that is common across towns, and one company
    # registered under four IDs.
    unrelated = [
        (f"U{n}", word(n), word(n + 1000), f"{n} Way", f"Town {n % 40}", "Land")
        for n in range(300)
    ]
    common_name_rows = [
        (f"K{n}", "Kiosk", word(n + 500), f"{n} Row", f"Town {n // 2}", "Land")
        for n in range(60)
    ]
    duplicate_rows = [
        ("A1", "Birch Traders", "Kim Doe", "1 Quay", "Town 2", "Land"),
        ("A2", "Alder Imports", None, None, "Town 1", None),
        ("A3", "Birch Tradres", None, None, "Town 2", "Land"),
        ("A4", "Birch Traders", "KIM DOE ", "1 quay", "Town 3", "Other"),
    ]
    customers = [*unrelated, *common_name_rows, *duplicate_rows]
    expired_versions = [
        (1, "A1   ", "Alder Imports", "Town 1", "Land", 19950101, 19970101, 0)
    ]
    warehouse.table("dim_customers").replace(
        table(spark, "dim_customers", expired_versions)
    )
    source = {
        "src_customers": table(spark, "src_customers", [*customers, [None] * 6]),
        "customer_snapshots": table(spark, "customer_snapshots"),
    }
    resolved_df = identities.resolve_identities(source, warehouse, 19991201)
    assert resolved_df.count() == len(customers)
    assert_rows(
        resolved_df.filter("group_size > 1").drop("contact_name", "contact_street"),
        [
            (f"A{n}   ", "A1   ", 4, "Birch Traders", "Town 2", "Land")
            for n in (1, 2, 3, 4)
        ],
    )
    assert (
        warehouse["company_records"].count()
        == len(unrelated) + len(common_name_rows) + 1
    )


def test_matching_has_high_precision_and_recall(spark):
    # Synthetic companies, many of which share a town or the first word of their name.
    rng = random.Random(0)
    customers = []
    company_by_id = {}
    stems = ["".join(rng.choices("abcdefghiklmnoprstu", k=8)) for _ in range(1500)]
    suffixes = [
        "Foods",
        "Imports",
        "Market",
        "Brothers",
        "Supplies",
        "Trading House",
        "Cellars",
    ]
    for company in range(2000):
        town = rng.randrange(120)
        name = f"{rng.choice(stems)} {rng.choice(suffixes)}"
        for _ in range(1 + (company % 10 == 0)):
            company_by_id[id_ := f"{len(customers):05d}"] = company
            address = f"{company} Way", f"Town {town}", f"Land {town % 20}"
            customers.append((id_, name, f"Kim {company}", *address))
    # Half have an expired version with a different town and name, but the same first word.
    expired_versions = [
        (
            key,
            id_,
            f"{name.split()[0]} Old {key}",
            f"Hamlet {key}",
            country,
            19950101,
            19970101,
            0,
        )
        for key, (id_, name, _, _, _, country) in enumerate(customers[::2])
    ]
    data = {
        "src_customers": customers,
        "dim_customers": expired_versions,
        "customer_snapshots": [],
    }
    tables = {name: table(spark, name, rows) for name, rows in data.items()}

    clusters = defaultdict(list)
    for row in identities.match_ids(
        identities.get_known_records(tables, tables, 19991201)
    ).collect():
        clusters[row.master_id].append(company_by_id[row.customer_id])
    is_true_match = [
        a == b for cluster in clusters.values() for a, b in combinations(cluster, 2)
    ]
    assert sum(is_true_match) > 0.95 * 200 and sum(is_true_match) > 0.95 * len(
        is_true_match
    )


def test_contacts_that_differ_after_long_prefix_are_not_linked(spark):
    rows = [(id_, None, "x" * 100 + id_, "y" * 100 + id_, None, None) for id_ in "ab"]
    tables = {
        name: table(spark, name) for name in ("dim_customers", "customer_snapshots")
    }
    tables["src_customers"] = table(spark, "src_customers", rows)
    records = identities.get_known_records(tables, tables, 19991201)
    assert_rows(
        records.select("contact_name", "contact_street"), [row[2:4] for row in rows]
    )
    assert_rows(identities.match_ids(records).select("group_size"), [(1,), (1,)])
