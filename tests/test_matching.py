"""Tests for owner identity resolution and address standardization. All names and addresses are synthetic."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from deedhouse.matching import queries
from deedhouse.matching.addresses import standardize_addresses
from deedhouse.matching.owners import (
    TYPO_FREQUENCY_RATIO,
    owner_identities,
    resolve_owners,
)
from deedhouse.plans.setup import import_tables
from deedhouse.schemas import (
    DIM_PARCEL,
    FACT_SALES,
    HISTORY_STAGING,
    OWNER_IDENTITIES,
    SALES_UPLOAD,
    SITE_STAGING,
)
from tests.building import row_multiset, sale, staged
from tests.comparing import assert_equals_sql
from tests.plain_owners import recall_and_precision

DAY = date(2020, 1, 15)
PARCELS = [{"id": n, "parcel_id": str(n)} for n in (1, 2, 3)]


def fact(name, days_later=0, amount=500):
    return {
        "id": 1,
        "sales_date": DAY + timedelta(days_later),
        "sales_amount": Decimal(amount),
        "owner_name": name,
    }


def group_names_by_identity(identities):
    names = defaultdict(set)
    for row in identities.collect():
        names[row.canonical_name, row.owner_kind, row.owner_id].add(row.owner_name)
    assert len({key[2] for key in names}) == len(names)
    return {key[:2]: members for key, members in names.items()}


def resolve_identities(frame, facts):
    other_inputs = (
        frame(SALES_UPLOAD, []),
        frame(HISTORY_STAGING, []),
        frame(DIM_PARCEL, PARCELS),
    )
    return owner_identities(frame(FACT_SALES, facts), *other_inputs)


def test_name_with_extra_tokens_matches_only_on_same_deed(frame):
    facts = [
        fact("ASH JO"),
        fact("ASH JO & SAMANTHA"),
        fact("ASH JOHANNA"),
        fact(" ., "),
    ]
    facts += [fact("ASH JO ANN", 1), fact("A.S.H. JO", 2)]
    assert sorted(
        map(sorted, group_names_by_identity(resolve_identities(frame, facts)).values())
    ) == [
        ["A.S.H. JO", "ASH JO", "ASH JO & SAMANTHA"],
        ["ASH JO ANN"],
        ["ASH JOHANNA"],
    ]


def test_owner_recall_and_precision_against_pairwise_baseline(spark, medium_dir):
    recall, precision = recall_and_precision(
        queries.owner_identity_resolution(spark, medium_dir), medium_dir
    )
    assert recall == 1 and precision > 0.75


def test_names_match_on_normalization_or_evidence_not_similarity_alone(frame):
    facts = [
        fact("O'NEIL, PAT"),
        fact("Oneil Pat et al", 1),
        fact("LEE KIM", 2),
        fact("LEE KIN", 3),
        fact(" ", 4),
    ]
    facts += [fact("FIRST OAK BANK", 100 + n) for n in range(TYPO_FREQUENCY_RATIO)] + [
        fact("FRIST OAK BANK", 5),
        fact("?", 6),
    ]
    uploads = staged(
        sale("1", DAY, "500", "ONEILL PAT"),
        sale("2", DAY, "1", "ASH JO & SAM"),
        sale("2", DAY, "1", "FOX AL"),
        sale("2", None, "1", "ASH JO and SAM"),
    )
    history = staged(
        {
            "parcel_id": "2",
            "owner": "ASH JO & SMA",
            "sale_date": "1/15/2020",
            "sale_price": "EXEMPT",
        }
    )
    other_inputs = (
        frame(SALES_UPLOAD, uploads),
        frame(HISTORY_STAGING, history),
        frame(DIM_PARCEL, PARCELS),
    )
    identities_df = owner_identities(frame(FACT_SALES, facts), *other_inputs)
    assert group_names_by_identity(identities_df) == {
        ("ONEIL PAT", "person"): {"O'NEIL, PAT", "Oneil Pat et al", "ONEILL PAT"},
        ("LEE KIM", "person"): {"LEE KIM"},
        ("LEE KIN", "person"): {"LEE KIN"},
        ("FOX AL", "person"): {"FOX AL"},
        ("?", "person"): {"?"},
        ("FIRST OAK BANK", "firm"): {"FIRST OAK BANK", "FRIST OAK BANK"},
        ("ASH JO & SAM", "household"): {
            "ASH JO & SAM",
            "ASH JO and SAM",
            "ASH JO & SMA",
        },
    }


def test_same_date_and_price_on_different_parcels_does_not_merge_buyers(frame):
    names = ["SMITH JOHN", "SMITH JOAN", "SMYTH JEAN"]
    facts = [
        fact(name, amount=250_000) | {"id": n} for n, name in enumerate(names, start=1)
    ]
    identities_df = resolve_identities(frame, facts)
    assert group_names_by_identity(identities_df) == {
        (name, "person"): {name} for name in names
    }


def test_detects_typos_by_frequency_ratio(frame):
    counts = {
        "FIRST OAK BANK": 10 * TYPO_FREQUENCY_RATIO,
        "FRIST OAK BANK": 10,
        "FIRST OAT BANK": 11,
    }
    facts = [
        fact(name, 1000 * i + n)
        for i, (name, count) in enumerate(counts.items())
        for n in range(count)
    ]
    identities_df = resolve_identities(frame, facts)
    assert sorted(map(sorted, group_names_by_identity(identities_df).values())) == [
        ["FIRST OAK BANK", "FRIST OAK BANK"],
        ["FIRST OAT BANK"],
    ]


def test_owner_id_is_stable_when_canonical_name_changes(spark, warehouse, frame):
    initial_tables = {
        DIM_PARCEL: frame(DIM_PARCEL, PARCELS),
        FACT_SALES: frame(FACT_SALES, [fact("ONEILL PAT")]),
    }
    import_tables(warehouse, initial_tables, "first")
    resolve_owners(warehouse)
    initial_df = warehouse.read(OWNER_IDENTITIES)
    new_sales_df = frame(
        FACT_SALES, [fact("ONEIL PAT"), fact("ONEIL PAT", 9), fact("NEW OWNER")]
    )
    import_tables(warehouse, {FACT_SALES: new_sales_df}, "second")
    query_rows = row_multiset(
        queries.owner_identity_resolution(spark, warehouse.location)
    )
    resolve_owners(warehouse)
    assert (
        row_multiset(
            warehouse.read(OWNER_IDENTITIES), "owner_name", "owner_id", "n_records"
        )
        == query_rows
    )
    updated = {
        row.owner_name: row for row in warehouse.read(OWNER_IDENTITIES).collect()
    }
    assert updated["ONEILL PAT"].canonical_name == "ONEIL PAT"
    assert (
        updated["ONEIL PAT"].owner_id
        == updated["ONEILL PAT"].owner_id
        == initial_df.first().owner_id
    )
    assert updated["NEW OWNER"].owner_id != initial_df.first().owner_id


def test_each_raw_name_maps_to_exactly_one_identity(spark, odd_dir):
    sql = r"""
        SELECT owner_name, count(*) AS n_rows
        FROM (SELECT owner_name FROM fact_sales UNION ALL SELECT owner_name FROM sales_upload
              UNION ALL SELECT "owner" FROM stg_sale_history)
        WHERE regexp_matches(owner_name, '[^\s.,]') GROUP BY 1"""
    identities_df = queries.owner_identity_resolution(spark, odd_dir).dropna()
    assert_equals_sql(identities_df.select("owner_name", "n_rows"), sql, odd_dir)


def test_parcel_address_is_selected_by_vote_across_sources(frame):
    def make_sale(parcel_id, address, days_later=0):
        return sale(parcel_id, DAY + timedelta(days_later), property_address=address)

    uploads = staged(
        make_sale("1", " 12 Ash Street"),
        make_sale("1", "12  ASH ST.", 1),
        *[make_sale("1", "12 ASH ST UNIT 2", 2)] * 9,
        make_sale("2", "ELM RD"),
        make_sale("2", "ELM RD", 1),
        make_sale("3", None),
        make_sale("3", "", 1),
    )
    parcels = [{"id": 1, "parcel_id": "1", "property_address": "12 ASH ST REAR"}]
    sites = staged(
        *[
            {"parcel_id": parcel_id, "site_location": "7 ELM ROAD"}
            for parcel_id in (" 2", None)
        ]
    )
    addresses_df = standardize_addresses(
        frame(SALES_UPLOAD, uploads),
        frame(DIM_PARCEL, parcels),
        frame(SITE_STAGING, sites),
    )
    assert sorted(row_multiset(addresses_df)) == [
        ("1", "12", "ASH", "ST", None, "12 ASH ST", 3, 4, 0.5),
        ("2", "7", "ELM", "RD", None, "7 ELM RD", 2, 3, pytest.approx(1 / 3)),
        ("3", None, None, None, None, None, 0, 0, None),
    ]


def test_nearly_all_county_addresses_parse_into_street_and_suffix(spark, medium_dir):
    rows = queries.address_standardization(spark, medium_dir).collect()
    assert len({row.parcel_id for row in rows}) == len(rows)
    assert sum(bool(row.street and row.suffix) for row in rows) > 0.99 * len(rows)
