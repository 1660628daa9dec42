"""Edge-case data for a small retail chain, guaranteeing little beyond keys and required columns.

All data is synthetic, and the raw input values are corrupted on purpose. Values are sampled from
short lists so that ties, exact halves and zero denominators are common.
"""

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from shelfline import model
from shelfline.model import Table
from tests.support import (
    as_text,
    order,
    product,
    record,
    store,
    supplier,
    write_dataset,
)

STORES = [
    store("S1", store_name='Quay "Nord", Hall\r\nTwo'),
    store("S2", store_name="Twin", region="NA", store_type="Hyper"),
    store("s2", store_name="Twin", region="all", store_type=""),
    store("S\N{GRINNING FACE}", store_name=" padded\\ ", region="north"),
    store("S\N{FULLWIDTH DIGIT ONE}", store_name=""),
    store("S9", region="Unopened"),
]
SUPPLIERS = [
    supplier("V1", reliability_score=0.125),
    supplier(
        "V2", avg_lead_time_days=0, reliability_score=0.875, supplier_name="Supplier V1"
    ),
    supplier("V3", avg_lead_time_days=-3, reliability_score=1.25),
    supplier("V4", avg_lead_time_days=23, reliability_score=0.7),
    supplier("V5"),
]
PRODUCTS = [
    product("P1", category="Ready-to-Eat"),
    product("P2", category="Kids' Café", product_name="Product P1", supplier_id="V2"),
    product("P3", category="ready-to-eat", unit_cost=Decimal("0.00"), supplier_id="V3"),
    product("P4", category=" Öl ", unit_cost=Decimal("-1.25"), supplier_id="V4"),
    product(
        "P5", supplier_id="gone", unit_price=Decimal("0.30"), unit_cost=Decimal("0.05")
    ),
    product("P6", unit_price=Decimal("1999.99"), unit_cost=Decimal("1000.01")),
    *(product(f"Q{i}", category="Unsold") for i in range(8)),
]

_STORED_WEEK_OFFSETS = [-9, -8, -7, -6, -5, -4, -3, -2, *range(41)]
_RAW_WEEK_OFFSETS = range(38, 76)

_DIRTY_TEXT = (
    *(None, "", " ", "\t", "NA", "N/A", "NULL", "NaN"),
    *(" NA", "null", 'a "note",\nover\r'),
)
_DIRTY_NUMBERS = (
    *(
        "-1",
        "-0",
        "0",
        "2",
        "1.5",
        "1.0",
        "1.",
        ".5",
        "+1",
        "1e3",
        "inf",
        "1,200",
        "1 2",
        "1\n",
    ),
    *(
        "1.0000000",
        "1.000001",
        "0.005",
        "1000000000",
        "-999999999.5",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ),
)
_DIRTY_DATES = (
    *(
        "2025-02-30",
        "2025-1-6",
        " 2025-01-06",
        "2025-01-06\n",
        "2025-01-07",
        "1899-12-25",
    ),
    *("1900-01-01", "2025-01-06 00:00:00", "20250106", "2025-13-01"),
)
_PADDING = (" ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", "\n")


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    inventory = _generate_records(rng, _STORED_WEEK_OFFSETS, fault_rate=0.06)
    orders = _generate_orders(rng, inventory, "T", fault_rate=0.06)

    overlapping = [
        row for row in inventory if row["week_start"] >= record(38)["week_start"]
    ]
    stored_keys = {_key(row) for row in overlapping}
    new_records = [
        r
        for r in _generate_records(rng, _RAW_WEEK_OFFSETS, 0.0)
        if _key(r) not in stored_keys
    ]
    updated_records = [
        row | rng.choice([{}, {}, {"closing_stock": 1}]) for row in overlapping[::2]
    ]
    updated_orders = [
        row | rng.choice([{}, {"store_id": "S1"}, order(row["order_id"], 60)])
        for row in orders[::9]
    ]
    return write_dataset(
        output_dir,
        stores=STORES,
        products=PRODUCTS,
        suppliers=SUPPLIERS,
        inventory=inventory,
        sales_orders=[*orders, order(""), order(" \t"), order("NA"), order("late", 50)],
        ledger_raw=_to_raw_rows(rng, model.LEDGER_RAW, updated_records + new_records),
        orders_raw=_to_raw_rows(
            rng,
            model.ORDERS_RAW,
            updated_orders + _generate_orders(rng, new_records, "U", 0.06),
        ),
        stores_raw=_to_raw_rows(
            rng, model.STORES_RAW, [store(f"S{n}") for n in range(2, 40)]
        ),
        products_raw=_to_raw_rows(
            rng,
            model.PRODUCTS_RAW,
            [product(f"{k}{n}") for k in "PQ" for n in range(60)],
        ),
        suppliers_raw=_to_raw_rows(
            rng, model.SUPPLIERS_RAW, [supplier(f"V{n}") for n in range(60)]
        ),
    )


def _key(row: dict) -> tuple:
    return tuple(row[name] for name in model.RECORD_KEY)


def _generate_records(
    rng: random.Random, week_offsets: list[int] | range, fault_rate: float
) -> list[dict]:
    faults = (
        {"units_sold": -3},
        {"closing_stock": -2},
        {"stockout_flag": 2},
        {"category": "Renamed"},
        {"supplier_id": "V5"},
        {"units_received_clean": None},
        {"units_received_missing_flag": 1},
        {"lost_sales_units": -1},
    )
    rows = []
    for store_id in [*(row["store_id"] for row in STORES[:-1]), "closed"]:
        for product_row in [*PRODUCTS[:6], product("retired")]:
            max_units_sold = rng.choice([0, 2, 6, 25])
            skip_rate = rng.choice([0, 0, 0, 0.1])
            for week_offset in week_offsets[
                : rng.choice([None, None, None, None, 1, 20])
            ]:
                if rng.random() < skip_rate:
                    continue
                row = _random_record(
                    rng, week_offset, store_id, product_row, max_units_sold
                )
                rows.append(
                    row | rng.choice(faults) if rng.random() < fault_rate else row
                )
                if rng.random() < fault_rate / 2 and week_offset > 0:
                    rows.append(
                        row | {"week_start": row["week_start"] - timedelta(days=2)}
                    )
    rng.shuffle(rows)
    return rows


def _random_record(
    rng: random.Random,
    week_offset: int,
    store_id: str,
    product_row: dict,
    max_units_sold: int,
) -> dict:
    units_sold = rng.randint(max_units_sold // 2, max_units_sold)
    spoilage_units = rng.choice([0, 0, 1])
    closing_stock = rng.choice([0, 4, 8, 16, 30, 200])
    units_received = rng.choice([None, 0, 4, 8])
    return record(
        week_offset,
        store_id=store_id,
        **{
            name: product_row[name]
            for name in ("product_id", "category", "supplier_id")
        },
        opening_stock=closing_stock
        + units_sold
        + spoilage_units
        + rng.choice([0, 0, 0, 1]),
        units_received_raw=units_received,
        units_received_clean=units_received,
        units_received_missing_flag=int(units_received is None),
        spoilage_units=spoilage_units,
        units_sold=units_sold,
        closing_stock=closing_stock,
        stockout_flag=int(rng.random() < (0.7 if closing_stock == 0 else 0.05)),
        lost_sales_units=rng.choice([0, 0, 0, 3]),
    )


def _generate_orders(
    rng: random.Random, records: list[dict], id_prefix: str, fault_rate: float
) -> list[dict]:
    prices = {row["product_id"]: row["unit_price"] for row in PRODUCTS}
    cent, rows = Decimal("0.01"), []
    for ledger_row in records:
        half = ledger_row["units_sold"] // 2
        for quantity in filter(None, (half, ledger_row["units_sold"] - half)):
            catalog_price = prices.get(ledger_row["product_id"], Decimal("5.00"))
            min_price = (catalog_price * Decimal("0.95")).quantize(cent)
            boundary_prices = [
                min_price - cent,
                min_price - 2 * cent,
                catalog_price + cent,
            ]
            transaction_price = rng.choice(
                [catalog_price, min_price] * 6 + boundary_prices
            )
            row = order(
                f"{id_prefix}{len(rows)}",
                **{name: ledger_row[name] for name in model.RECORD_KEY},
                order_date=ledger_row["week_start"] + timedelta(days=rng.randint(0, 6)),
                quantity=quantity,
                catalog_unit_price=catalog_price,
                transaction_unit_price=transaction_price,
                revenue=transaction_price * quantity,
            )
            faults = (
                {"quantity": 0},
                {"revenue": row["revenue"] + cent},
                {"order_date": row["week_start"] + timedelta(days=7)},
                {"week_start": record(-1)["week_start"]},
                {"synthetic_flag": 0},
                {"catalog_unit_price": catalog_price + cent},
            )
            rows.append(row | rng.choice(faults) if rng.random() < fault_rate else row)
    return rows


def _to_raw_rows(rng: random.Random, table: Table, rows: list[dict]) -> list[dict]:
    """Convert rows to strings, injecting duplicates, corrupt values, and header and null rows.

    Rows for store S1 are never corrupted, so that some time series stay complete.
    """
    raw_rows = [
        dict(zip(table.columns, table.columns)),
        dict.fromkeys(table.columns),
    ] * 2
    for row in map(as_text, rows):
        draw = 1 if row.get("store_id") == "S1" else rng.random()
        if draw < 0.25:
            raw_rows.append(_corrupt_row(rng, table, row))
        elif draw < 0.30:
            corrupt_copies = [
                _corrupt_row(rng, table, row) for _ in range(rng.randint(1, 2))
            ]
            raw_rows += [row, *corrupt_copies]
        else:
            raw_rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    rng.shuffle(raw_rows)
    return raw_rows


def _corrupt_row(rng: random.Random, table: Table, row: dict) -> dict:
    column = rng.choice(table.columns)
    text = row[column] or ""
    pad = rng.choice(_PADDING)
    zero_padded = (f"0{text}", f"{text}.0", f"{text}0")
    format_variants = (pad + text, text + pad, text.upper(), text.lower(), *zero_padded)
    dirty_values = (
        _DIRTY_DATES if column in ("week_start", "order_date") else _DIRTY_NUMBERS
    )
    replacements = rng.choice([_DIRTY_TEXT, format_variants, dirty_values])
    return row | {column: rng.choice(replacements)}
