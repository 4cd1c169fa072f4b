"""Edge-case warehouse tables. All rows, names and malformed files are synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

from tests.support import make_sale, week

(
    SEASONAL,
    CONSTANT,
    JUST_ENOUGH,
    ONE_SHORT,
    TAKEN_BACK,
    NEVER_SOLD,
    NO_STORE,
    PAIRS,
    NEWCOMER,
) = range(1, 10)
UNREQUESTED, TWIN, GAINS_LATE, LOSES_LATE, GAPPY, NO_CLASS, FLAT_NEWCOMER = range(
    10, 17
)
UNKNOWN_SKU = 999
MODELLED_SKUS = [SEASONAL, CONSTANT, JUST_ENOUGH, PAIRS, TWIN, GAINS_LATE, GAPPY]

_REQUESTS = (
    ONE_SHORT,
    SEASONAL,
    None,
    ONE_SHORT,
    UNKNOWN_SKU,
    *range(1, 10),
    *range(11, 17),
    None,
)
_ALL_WEEKS = range(-53, 130)
_STORES = (1, 63, 64, 65, -1, -64, 2**40, 2**63 - 1, -(2**63))
_YEAR_PAIRS = (
    (10, 5),
    (5, 10),
    (10, 9),
    (11, 9),
    (12, 9),
    (0, 10),
    (10, -2),
    (2, -10),
    (-10, -5),
    (-5, 5),
)
_SECOND_ITEM, _ITEM_WITHOUT_SKU = 101, 102


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows for every table except the calendar. Each SKU has an item with the same ID."""
    return {
        "unit_sales": _sales_rows(),
        "item_master": _item_rows(),
        "forecast_requests": [
            (3 * position - 4, sku) for position, sku in enumerate(_REQUESTS)
        ],
        "request_files": [
            (1, "list.csv", 'Note,SKU\n"a, b",1\nc,\nd,x\n'),
            (2, "list.csv", None),
            (3, None, "SKU\n2"),
        ],
        "sku_vendors": [
            (SEASONAL, 7, ' Orchard "Best", Sàrl '),
            (CONSTANT, 7, "orchard\r\nbest\\"),
            (PAIRS, None, "No number"),
            (TWIN, 8, ""),
            (GAPPY, 9, None),
            (UNKNOWN_SKU, 7, None),
        ],
        "extra_holidays": [
            *(
                ("Fair", day)
                for day in ("2016-07-03", "2017-04-16", "2017-04-16", "2017-04-25")
            ),
            *(("Fair", day) for day in ("2018-07-01", "2019-04-14")),
            *(
                ("fair ", day)
                for day in (
                    "2017-04-18",
                    "2008-06-11",
                    "0218-01-01",
                    "0001-01-01",
                    "9999-12-31",
                )
            ),
            *(
                ("Typo", day)
                for day in ("2017-02-30", "2017-4-16", "2017-04-16\n", " 2017-04-16")
            ),
            *(("Typo", day) for day in ("0000-01-01", "", None)),
            ("Christmas", "2017-12-25"),
            ("Fête", "2018-06-30"),
            (None, "2018-07-01"),
        ],
        "planner_forecasts": _plans(),
        "demand_curves": _curve_rows(),
    }


def _sales_rows() -> list[tuple]:
    rng = random.Random(7)

    def sample_seasonal_units(index):
        return (
            round(
                8
                * (
                    20
                    + index / 20
                    + 8 * math.sin(index * 2 * math.pi / 52.18)
                    + rng.uniform(-2, 2)
                )
            )
            / 8
        )

    rows = [
        make_sale(
            rng.choice([SEASONAL, _SECOND_ITEM]),
            index,
            sample_seasonal_units(index),
            store,
            rng.choice([1, 1, 1, 5, 6, 200]),
        )
        for index in _ALL_WEEKS
        for store in rng.sample(_STORES, 4)
    ]
    weekly_units = {index: sample_seasonal_units(index) for index in _ALL_WEEKS}
    rows += [
        make_sale(item, index, units * item)
        for index, units in weekly_units.items()
        for item in (UNREQUESTED, TWIN)
    ]
    rows += [
        make_sale(NEWCOMER, index, weekly_units[index] + 1) for index in range(92, 120)
    ]
    rows += [
        make_sale(FLAT_NEWCOMER, index, 1, store)
        for index in range(90, 104)
        for store in (1, 2, 3, None)
    ]
    rows += [make_sale(CONSTANT, index, 4) for index in _ALL_WEEKS]
    rows += [
        make_sale(JUST_ENOUGH, index, rng.randint(1, 9)) for index in range(0, 104, 4)
    ]
    rows += [
        make_sale(ONE_SHORT, index, 3 + index % 2 if index < 25 else -1)
        for index in range(80)
    ]
    rows += [
        make_sale(TAKEN_BACK, index + offset, units)
        for index in range(30)
        for offset, units in ((0, 2), (52, -10))
    ]
    rows += [make_sale(NO_STORE, index, 5, store=None) for index in range(60)]
    for index, (year1_units, year2_units) in enumerate(_YEAR_PAIRS * 3):
        rows += [
            make_sale(PAIRS, index, year1_units),
            make_sale(PAIRS, index + 52, year2_units),
        ]
    rows += [
        make_sale(GAINS_LATE, 3 * n, rng.randint(2, 9), late_days=1 if n else 900)
        for n in range(26)
    ]
    rows += [make_sale(LOSES_LATE, 3 * n, 5 + n % 3) for n in range(26)] + [
        make_sale(LOSES_LATE, 0, -5, late_days=900)
    ]
    rows += [
        make_sale(GAPPY, index, 5 + index % 3)
        for index in (*range(6, 20), *range(23, 40), *range(44, 95))
    ]
    rows += [
        make_sale(GAPPY, 50, 900),
        make_sale(GAPPY, 50, 900),
        make_sale(GAPPY, 51, None, store=2),
        make_sale(GAPPY, 97, None),
    ]
    rows += [
        make_sale(item, index, 2 + index % 5)
        for index in range(0, 104, 9)
        for item in (NO_CLASS, _ITEM_WITHOUT_SKU)
    ]
    rows += [
        make_sale(None, 5, 1),
        make_sale(None, 5, 1),
        make_sale(UNKNOWN_SKU, 110, 1),
        make_sale(None, 5, None, store=None),
    ]
    edge_case_dates = (
        None,
        date(1970, 1, 1),
        date(2099, 12, 31),
        date(2014, 12, 27),
        date(2014, 12, 28),
        date(2021, 1, 2),
    )
    rows += [(day, SEASONAL, 1, 3.0, datetime(2018, 7, 1)) for day in edge_case_dates]
    at_close = datetime(2016, 9, 19)
    just_before_close = datetime(2016, 9, 25, 23)
    return rows + [
        (week(10), CONSTANT, 1, 0.0, at_close),
        (week(11), CONSTANT, 1, 0.0, just_before_close),
    ]


def _item_rows() -> list[tuple]:
    fruit_skus = (
        SEASONAL,
        CONSTANT,
        ONE_SHORT,
        NEWCOMER,
        UNREQUESTED,
        TWIN,
        FLAT_NEWCOMER,
    )
    names = {
        SEASONAL: " Café 12-oz. (6/pk)",
        CONSTANT: "",
        JUST_ENOUGH: None,
        PAIRS: 'two\nlines, "quoted"\t🍐',
    }
    fruit_hierarchy = (1, "Fruit", 1, "Fresh")
    tools_hierarchy = (2, "Tools", 2, "D.I.Y.")
    rows = [
        (
            sku,
            sku,
            names.get(sku, f"Product {sku}"),
            *(fruit_hierarchy if sku in fruit_skus else tools_hierarchy),
        )
        for sku in range(1, 17)
        if sku not in (NO_CLASS, GAPPY)
    ]
    return rows + [
        (NO_CLASS, NO_CLASS, "Loose", None, None, 3, None),
        (GAPPY, GAPPY, "Stray", None, "Lost", None, None),
        (_SECOND_ITEM, SEASONAL, "café", 2, "tools", 1, "Fresh"),
        (_ITEM_WITHOUT_SKU, None, "Bag", 1, "Fruit ", None, None),
        (103, None, None, None, None, 4, "Empty"),
    ]


def _plans() -> list[tuple]:
    rng = random.Random(11)
    timestamps = (
        "2018-03-01",
        "2018-06-01",
        "2018-07-08 12:00",
        "2018-12-01",
        "2019-01-05",
    )
    issue_times = [datetime.fromisoformat(timestamp) for timestamp in timestamps]
    rows = [
        (sku, week(index), rng.choice([None, 0.0, -2.0, 4.0, 8.0, 25.5]), issued_at)
        for sku in (SEASONAL, CONSTANT, PAIRS, TWIN, GAPPY, NEWCOMER, UNKNOWN_SKU)
        for index in range(95, 184)
        for issued_at in rng.sample(issue_times, rng.randint(0, 3))
    ]
    return (
        rows
        + rows[::5]
        + [
            (NEVER_SOLD, week(105), 0.0, issue_times[0]),
            (NO_CLASS, week(140), None, issue_times[0]),
        ]
    )


def _curve_rows() -> list[tuple]:
    base_curve = {
        "t0": week(0),
        "span_days": 721,
        "last_ds": week(103),
        "y_min": 10.0,
        "y_max": 35.0,
        "y_scale": 27.0,
        "k": 0.8,
        "m": 0.4,
        "sigma": 0.1,
        "changepoints": [(0.25, 0.5), (0.6, -0.3), (0.7, 0.0), (1.2, 1.0)],
        "harmonics": [(0.05 / r, -0.03 / r) for r in range(1, 11)],
        "holiday_effects": [
            ("Fair", 0.2),
            ("Fair", 0.1),
            ("fair ", 0.5),
            ("Unheard of", 1.0),
        ],
    }
    overrides_by_sku = {
        SEASONAL: {},
        CONSTANT: {
            "changepoints": [],
            "harmonics": [],
            "holiday_effects": [],
            "y_min": -5.0,
        },
        TWIN: {"last_ds": week(77), "harmonics": [(0.01, 0.02)] * 13},
        NEWCOMER: {
            "last_ds": date(2018, 6, 26),
            "k": -5000.0,
            "harmonics": [(0.3, 0.1)] * 3,
        },
        NEVER_SOLD: {"y_min": 0.0, "y_max": 0.0, "y_scale": 0.0},
        UNREQUESTED: {"last_ds": date(1999, 1, 3)},
        JUST_ENOUGH: {"span_days": 0},
        ONE_SHORT: {"sigma": None},
        TAKEN_BACK: {"changepoints": None},
        NO_STORE: {"harmonics": [(0.1, 0.1), None]},
        PAIRS: {"holiday_effects": [(None, 0.1)]},
        GAPPY: {"changepoints": [(0.5, None)]},
    }
    return [
        (sku, *(base_curve | overrides).values())
        for sku, overrides in overrides_by_sku.items()
    ]
