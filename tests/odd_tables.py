"""Generate a small edge-case dataset: nulls, ties, duplicates, very large IDs, Unicode and malformed text.

All values are synthetic, and many are intentionally corrupt.
"""

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from deedhouse import schemas
from tests.building import (
    NOON,
    arrow_table,
    page,
    residential_html,
    results_html,
    site_html,
)

ALL_TABLES = (
    *schemas.WAREHOUSE_TABLES,
    schemas.SALES_FILES,
    schemas.CAPTURED_PAGES,
    schemas.STREET_SEARCHES,
)

KNOWN_PARCELS = [f"{n:011d}" for n in range(1, 36)] + [
    "",
    "7",
    "é𝔁0000000z1",
    " 0000000001",
    "555555555555",
]
KEYS = [*range(-2, 36), 2**40, 2**53 + 1]
PARCELS = (
    KNOWN_PARCELS
    + [KNOWN_PARCELS[0]] * 20
    + ["000000000019", "99999999999", "999999999980", "88888888888"]
)
TAX_MAPS = [f"01-{n:02d}" for n in range(400)] + [
    "",
    "  ",
    "01-01-001:0001-A",
    "01-01-001:0001-B",
    KNOWN_PARCELS[1],
]
OWNERS = [
    None,
    "",
    " \t",
    "LEE KIM",
    "lee  kim ",
    "LEE KIN",
    "LÉE KIM",
    "L𝔈E KIM",
    "A",
    "AB",
    "O'NEIL, PAT",
]
OWNERS += [
    'THE "OAK" TRUST',
    "RAY ALEX\nC/O RAY",
    "RAY\r\nALEX\\",
    "ACME <EXEC> &amp; CO",
    "X" * 300,
    "X" * 299 + "Y",
]
ADDRESSES = [
    None,
    "",
    "12 ",
    "12",
    "1 MAIN ST",
    "22  main st",
    "MAPLE RD",
    "9 2ND AVE",
    "12A ELM ST",
    " 3 MAIN ST",
]
ADDRESSES += ["4 ÉLAN WAY", "5 m% CT", "٣ MAIN ST", "6 ZINC LN"]
DAYS = [
    date(2020, 2, 29) + timedelta(days)
    for days in (0, 1, 14, 15, 29, 306, 307, 365, 366, 730, 1100)
]
DAYS += [
    None,
    date(1984, 12, 31),
    date(2015, 1, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 12, 31),
]
DAYS += [date(2025, 1, 1)]
DATE_TEXTS = [
    "",
    "02/29/2020",
    "2/29/2020",
    "2020-02-29",
    "3/1/2020",
    "01/01/2024",
    "12/31/2024",
    "2024-06-30",
] * 3
DATE_TEXTS += [
    "12/31/2023",
    "02/30/2020",
    "2020-2-29",
    "13/01/2020",
    "1/1/20",
    " 3/1/2020 ",
    "01/01/0000",
    "٣/1/2020",
]
AMOUNT_TEXTS = [
    "1000",
    "1000",
    "2500",
    "1",
    "+1",
    " 01 ",
    "0",
    "-5",
    "2147483647",
    "-2147483648",
] * 2
AMOUNT_TEXTS += [
    None,
    "",
    "2147483648",
    "1.00",
    "$900",
    "1,000",
    "10...",
    "...",
    "1..",
    "1…",
]
AMOUNT_TEXTS += ["١٢", "7\n", "\t7", "1e3"]
PRICE_TEXTS = [
    "$1,000",
    "$1,050.5",
    "1000",
    "$1",
    "1.00",
    "$0",
    "-$20",
    " $2,500 ",
    "",
    " ",
    "$",
    "1.005",
    "EXEMPT",
]
PRICE_TEXTS += ["9" * 17, "9" * 18]
AMOUNTS = [
    None,
    None,
    "0",
    "-10",
    "0.01",
    "100",
    "300",
    "300",
    "300",
    "900",
    "900.01",
    "99.99",
    "123456789012.34",
]
LAND_USES = [
    None,
    "",
    "-",
    "R-Semi-Detached",
    "C - Retail",
    "Vacant",
    "-Unclassified",
    "𝔁x-y",
]
PLACES = [
    None,
    None,
    "",
    "Elm Borough",
    "Elm Borough",
    "Elm Borough",
    "ELM BOROUGH",
    "Oak's Ferry",
]
AREAS = ["1,200", "1200", "1100", "1300", "1,250", "999999999"] * 3 + [
    None,
    "0",
    "N/A",
    "1,200 SF",
    "1" * 10,
]
SHEET_VALUES = [
    "",
    "2",
    "07",
    "-1",
    "2.0",
    ".25",
    "5.",
    "7+",
    "1,204.5",
    "99999999999",
    "NaN",
    "A & B",
    None,
]


def write_tables(
    output_dir: Path, rows_by_table: dict[schemas.Table, list[dict]]
) -> str:
    for table, rows in rows_by_table.items():
        pq.write_table(arrow_table(table, rows), output_dir / f"{table.name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[schemas.Table, list[dict]]:
    row_gen = _RandomRowGenerator(seed)
    return {
        schemas.SALES_UPLOAD: [
            {
                "src_seq": n - 5,
                "batch_id": n // 100,
                "scraped_at": row_gen.moment(),
                **row_gen.sale(),
            }
            for n in range(500)
        ],
        schemas.DIM_PARCEL: [
            row_gen.parcel(key, parcel_id)
            for key, parcel_id in zip(KEYS, KNOWN_PARCELS)
        ],
        schemas.FACT_SALES: [
            *[row_gen.fact() for _ in range(400)],
            *[row_gen.fact() for _ in range(20)] * 2,
            *[
                {
                    "id": 5,
                    "sales_date": day,
                    "sales_amount": Decimal(50),
                    "owner_name": "",
                }
                for day in DAYS * 2
            ],
        ],
        schemas.AMOUNT_ERRORS: [
            {
                **row_gen.sale(),
                "sales_amount": row_gen.choice(
                    ["10...", "$1,0...", "105...9", "...", "0...", "10"]
                ),
            }
            for _ in range(150)
        ],
        schemas.RESIDENTIAL_DETAILS: [
            {"id": key, **row_gen.building()} for key in [*KEYS[:28], 2**54]
        ],
        schemas.RESIDENTIAL_STAGING: [
            row_gen.staged(n, row_gen.building()) for n in range(60)
        ],
        schemas.SITE_STAGING: [
            row_gen.staged(
                n, {name: row_gen.choice(PLACES) for name in schemas.STAGED_SITE_FIELDS}
            )
            for n in range(30)
        ],
        schemas.HISTORY_STAGING: [
            row_gen.staged(
                n,
                dict(
                    zip(("owner", "sale_date", "sale_price"), row_gen.history_entry())
                ),
            )
            for n in range(300)
        ],
        schemas.SALES_FILES: [
            {"file_id": n**9 - 2, "file_name": "sales.csv", "csv_text": text}
            for n, text in enumerate(
                [
                    "",
                    "header only",
                    *2 * [row_gen.csv_text()],
                    row_gen.csv_text(),
                    row_gen.csv_text(),
                ]
            )
        ],
        schemas.CAPTURED_PAGES: [row_gen.page(n - 3) for n in range(260)],
        schemas.STREET_SEARCHES: [row_gen.search(n) for n in range(60)],
    }


class _RandomRowGenerator(random.Random):
    def moment(self):
        hours = self.choice([0, 0, 1, 71, 72, 73, 144])
        minutes = self.choice([0, 15, 30, 45])
        return NOON + timedelta(
            hours=hours, minutes=minutes, microseconds=self.choice([0, 0, 1, -1])
        )

    def sale(self):
        value_pools = (
            PARCELS,
            TAX_MAPS,
            OWNERS,
            ADDRESSES,
            DAYS,
            AMOUNT_TEXTS,
            LAND_USES,
        )
        return {
            name: self.choice(pool)
            for name, pool in zip(schemas.SALE_COLUMNS, value_pools)
        }

    def record(self):
        fields = list({**self.sale(), "sales_date": self.choice(DATE_TEXTS)}.values())
        return self.choice([fields] * 12 + [fields[:6], [*fields, ""]])

    def parcel(self, surrogate_key, parcel_id):
        return {
            "id": surrogate_key,
            "parcel_id": parcel_id,
            "tax_map_id": self.choice([None, *TAX_MAPS[-8:]]),
            "property_address": self.choice(ADDRESSES),
            "land_use_type": self.choice([None, "", "r", "RR", *"RRRRRRR"]),
            "land_use_subtype": self.choice([None, "", "Semi"]),
            **{name: self.choice(PLACES) for name in schemas.SITE_ATTRIBUTES},
            "last_modified_date": self.choice([None, NOON]),
        }

    def fact(self):
        amount = self.choice(AMOUNTS)
        return {
            "id": self.choice([*KEYS[:-4], *KEYS[-2:], *KEYS[:1] * 15, 777, 2**53 + 9]),
            "sales_date": self.choice(DAYS),
            "sales_amount": amount and Decimal(amount),
            "owner_name": self.choice(OWNERS),
        }

    def building(self):
        attributes = {
            "style": self.choice([None, "", *["ROW"] * 6]),
            "base_area": self.choice(AREAS),
            "year_built_effective_year": self.choice(
                [None, "1931 / 1941", "1968 /", "0 / 0", "0999", "UNK / 1990"]
            ),
            "remodeled_year": self.choice([None, "", "1999", "1999\n", "19999"]),
            "bed_rooms": self.choice([None, 0, 3, 2**31 - 1]),
            "full_baths": self.choice([None, 1, 2]),
        }
        return self.choice([{}, {"acres": 0.25}, *[attributes] * 10])

    def staged(self, src_seq, values):
        return {
            "src_seq": src_seq,
            "parcel_id": self.choice([None, *PARCELS]),
            **values,
        }

    def history_entry(self):
        return [
            self.choice(OWNERS),
            self.choice([None, *DATE_TEXTS]),
            self.choice([None, *PRICE_TEXTS]),
        ]

    def csv_text(self):
        buffer = io.StringIO()
        for record in [schemas.CSV_HEADER, *[self.record() for _ in range(80)]]:
            line_ending = self.choice(["\r\n", "\n", "\n\r\n"])
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(
                record
            )
        return buffer.getvalue().rstrip("\r\n")

    def page(self, page_id):
        page_type = self.choice(
            ["results", "other", *["residential"] * 5, *["site"] * 8]
        )
        if page_type == "results":
            html = results_html(
                [[*self.record(), "Map Link"] for _ in range(self.choice([0, 40]))]
            )
        elif page_type == "residential":
            known_labels = [
                attribute.label for attribute in schemas.BUILDING_ATTRIBUTES
            ]
            labels = self.choices(
                [*known_labels, "", "Bedrooms", "Total OBY Value"], k=page_id % 25
            )
            html = residential_html(
                (label, self.choice(SHEET_VALUES)) for label in labels
            )
        else:
            labels = self.choices(
                [
                    *schemas.SITE_LABELS.values(),
                    schemas.CLOSING_SITE_LABEL,
                    "Municipality's",
                ],
                k=14,
            )
            fields = [
                (
                    label,
                    self.choice(["", "Approved", "Residential", "LOT: 7", "é  <b>"]),
                )
                for label in labels
            ]
            html = site_html(
                fields,
                [
                    self.history_entry()[: self.choice([1, 2, 3, 3, 3])]
                    for _ in range(12)
                ],
            )
        html = self.choice([None, "<p>Please try again", *[html] * 8])
        return page(
            page_id, page_type, html, self.choice([None, *PARCELS]), self.moment()
        )

    def search(self, search_id):
        date_bounds = [None] * 3 + [
            "2020-02-29",
            "2015-01-01",
            "2024-12-31",
            "2021-02-30",
            "12/31/2020",
            "",
            "2020-2-1",
        ]
        return {
            "search_id": search_id,
            "street_name": self.choice(
                [
                    None,
                    "",
                    "m",
                    "M",
                    "Main St",
                    "main street",
                    "m%",
                    "_",
                    "él",
                    "2nd",
                    " 3",
                ]
            ),
            "start_date": self.choice(date_bounds),
            "end_date": self.choice(date_bounds),
            "requested_on": date(2024, 12, 31),
        }
