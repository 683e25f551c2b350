"""A small synthetic shop dataset full of edge cases: ties, nulls, duplicates and unusual strings."""

import random
from datetime import datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

from keepline.sources import schemas
from tests.helpers import days_ago, write_inputs

GUEST_CUSTOMER_ID = "guest"
UNICODE_NORMALIZATION_VARIANTS = ["Île", "Île"]
# These two characters sort in opposite orders in UTF-8 and UTF-16.
HIGH_CODE_POINT_CHARS = ["～", "\U0001f600"]
EDGE_CASE_STRINGS = [
    "",
    "nan",
    " East",
    "east ",
    'a "b", c',
    "x\\",
    "a\nb",
    "a\r\nb",
    *UNICODE_NORMALIZATION_VARIANTS,
    *HIGH_CODE_POINT_CHARS,
]
CUSTOMER_IDS = [
    GUEST_CUSTOMER_ID,
    "",
    "c1",
    "C1 ",
    *HIGH_CODE_POINT_CHARS,
    *(f"C{number}" for number in range(1, 138)),
]
CLOSED_ACCOUNT_IDS = ["closed-1", "closed-2", "closed-3"]
DAY_OFFSETS = [
    -400,
    -2,
    0,
    0,
    1,
    29,
    30,
    31,
    89,
    90,
    90,
    91,
    91,
    92,
    180,
    181,
    182,
    273,
    365,
    366,
    500,
    730,
    790,
    900,
]
AMOUNTS = [
    None,
    "0",
    "-10",
    "10",
    "10",
    "10",
    "1.09",
    "0.05",
    "19.99",
    "250.50",
    "9999999.99",
]
PROBABILITIES = [
    0.0,
    0.1,
    0.1,
    0.3,
    0.32994,
    0.32995,
    0.33,
    0.5,
    0.500001,
    0.65994,
    0.65996,
    0.66,
    0.7,
    0.9,
    1.0,
]

# Synthetic CSV exports, deliberately malformed. None marks a missing line.
CSV_EXPORTS = {
    ("purchases_a.csv", "purchases"): [
        "transaction_id,customer_id,transaction_date,amount,category,discount_used",
        'T1,A,2025-12-30 12:00:00,10.5,"Screens, 27""",1',
        'T1,A,2025-12-30 12:00:00,10.5,"Screens, 27""",1',
        "T2,B,2025-12-31T12:00:00,-3,,0",
        "",
        '"","C","","","",""',
        "T3, B,2024-02-29,9999999999999999.99,x\\,",
        "T4,B,2025-02-30,1,,0",
        "T5,B,2025-02-03 24:00:00,1,,0",
        "T6,B,0000-01-01,1,,0",
        "T7,B,2025-2-3,1,,0",
        "T8,B,2025-02-03,1.234,,0",
        "T9,B,2025-02-03, 1,,0",
        "T10,B,2025-02-03,٣,,0",
        "T11,B,2025-02-03,1,,2",
        "T12,B,2025-02-03,12,50,,0",
        'T13,"B,2025-02-03,1,,0',
        "T14,B",
        "transaction_id,customer_id,transaction_date,amount,category,discount_used",
    ],
    ("purchases_b.csv", "purchases"): [
        '"amount",till,transaction_date,customer_id,transaction_id',
        "7,1,2025-01-05,D,",
    ],
    ("purchases_c.csv", "purchases"): [
        "transaction_id,customer_id,transaction_date,Amount",
        "T1,A,2025-01-05,1",
    ],
    ("purchases_d.csv", "purchases"): [None, "T1,A,2025-01-05,1"],
    ("purchases_e.csv", "purchases"): ["", "T1,A,2025-01-05,1"],
    ("purchases_f.csv", "purchases"): ["transaction_id,,amount"],
    ("customers_b.csv", "customers"): [
        "customer_id,signup_date,age,gender,region,acquisition_channel",
        "A,2024-01-01,30,Female,East,Referral",
        "B,2024-01-01,forty,Female,East,Referral",
        "B,2024-01-02,-1,,,",
        "B,2024-01-03,41,,,",
        ",2024-01-01,30,Female,East,Referral",
        "E,2024-01-01 00:00:00,30,,,",
        "F,,1234567890,,,",
    ],
    ("customers_a.csv", "customers"): [
        "age,customer_id,signup_date,gender,region,acquisition_channel",
        "007,A,,,,",
    ],
    ("engagement_a.csv", "engagement"): [
        "customer_id,support_tickets_last_90d,app_logins_last_30d,email_open_rate,avg_support_csat",
        "A,1,2,35%,4",
        "A,-1,2,35,4.25",
        "A,1,2,0.3,4",
        "B,1.0,2,0.3,4",
        "C,1,2,.3,4",
        ",,,,",
    ],
}
SEGMENT_RULES = [
    (1, "desk", 2, "Everyone", None, None, None, None, None, None),
    (2, "desk", 1, "Top", 4, None, 4, 9, None, None),
    (3, "desk", 1, "Top", 4, None, None, None, 0, 3),
    (4, "desk", 3, "Hidden", 1, 1, None, None, None, None),
    (5, "Desk", -1, "Crossed", 4, 2, None, None, None, None),
    (6, "", 0, "", None, 2, None, None, None, None),
]
SAVED_SLICERS = [
    (1, None, None, None, None),
    (2, [], [], [], ["Low"]),
    (
        3,
        ["Champions", "Champions", None, "Hibernating"],
        ["East", None, ""],
        None,
        None,
    ),
    (4, None, [None], None, None),
    (5, ["Cannot Lose Them"], None, None, None),
    (
        6,
        None,
        [UNICODE_NORMALIZATION_VARIANTS[0], "East"],
        ["Referral"],
        ["High", "Medium"],
    ),
]


def _generate_profile(rng: random.Random) -> tuple:
    def sample_string(common_value: str) -> str | None:
        return rng.choice([common_value] * 12 + [None, None, *EDGE_CASE_STRINGS])

    signup_date = rng.choice([None, *map(days_ago, DAY_OFFSETS + [400, 600] * 6)])
    return (
        signup_date,
        rng.choice([None, -1, 17, 18, 40, 75, 76]),
        sample_string("Female"),
        sample_string("East"),
        sample_string("Referral"),
    )


def _generate_purchases(rng: random.Random) -> list[tuple]:
    rows = []
    for number in range(450):
        transaction_date = days_ago(rng.choice(DAY_OFFSETS))
        ingestion_delay = timedelta(days=rng.choice([-20, 0, 0, 0, 0, 1, 7, 8, 150]))
        rows.append(
            (
                rng.choice([None, "T-reused", *[f"T{number}"] * 8]),
                rng.choice(
                    [GUEST_CUSTOMER_ID] * 60
                    + [None] * 5
                    + CLOSED_ACCOUNT_IDS
                    + CUSTOMER_IDS[:-12]
                ),
                rng.choice([None, *[transaction_date] * 12]),
                (amount := rng.choice(AMOUNTS)) and Decimal(amount),
                rng.choice([None, "", "Books", "Books", "books", "Home, Kitchen"]),
                rng.choice([None, 0, 1]),
                datetime.combine(
                    transaction_date + ingestion_delay,
                    rng.choice([time.min, time(2, 30), time.max]),
                ),
            )
        )
    for row in rng.sample(rows, 90):
        amount = rng.choice([row[3], row[3], Decimal("11")])
        rows.append(
            (
                *row[:3],
                amount,
                *row[4:6],
                row[6] + timedelta(days=rng.choice([0, 0, 3, 22, 300])),
            )
        )
    ingested_at = datetime(2025, 3, 30, 2, 30)
    rows.append(
        ("T-undated", CUSTOMER_IDS[-1], None, Decimal("5"), None, None, ingested_at)
    )
    rows.append(
        (None, CUSTOMER_IDS[-2], days_ago(3), Decimal("5"), None, None, ingested_at)
    )
    rows.append(
        ("T-unpriced", CUSTOMER_IDS[-3], days_ago(3), None, None, None, ingested_at)
    )
    return rows


def _generate_model_scores(rng: random.Random) -> list[tuple]:
    runs = [("boosted_trees", days) for days in (9, 90, 184, 273)] + [
        ("decision_tree", 89),
        ("decision_tree", 92),
    ]
    rows = [
        (
            customer_id,
            model,
            days_ago(days),
            rng.choice([*PROBABILITIES, round(rng.random(), 6)]),
        )
        for model, days in runs
        for customer_id in CUSTOMER_IDS[:120] + CLOSED_ACCOUNT_IDS
        if rng.random() < 0.8
    ]
    return [
        *rows,
        *rng.sample(rows, 50),
        (GUEST_CUSTOMER_ID, "one_case", days_ago(100), 0.2),
    ]


def _generate_customer_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for update_id in range(1, 121):
        is_deleted = rng.random() < 0.25
        customer_id = rng.choice(
            [GUEST_CUSTOMER_ID] * 10
            + CUSTOMER_IDS[:20]
            + CLOSED_ACCOUNT_IDS
            + ["new-1", "new-2"]
        )
        profile = (None,) * 5 if is_deleted else _generate_profile(rng)
        rows.append(
            (
                update_id,
                customer_id,
                datetime(2026, 1, rng.randint(3, 6)),
                is_deleted,
                *profile,
            )
        )
    return rows + rng.sample(rows, 15)


def write_edge_case_inputs(folder: Path) -> str:
    rng = random.Random(7)
    counts = [None, -1, 0, 3, 4000]
    rates = [None, -0.1, 0.0, 0.35, 1.0, 5.0, 35.0]
    engagement = [
        (
            customer_id,
            rng.choice(counts),
            rng.choice(counts),
            rng.choice(rates),
            rng.choice(rates),
        )
        for customer_id in CUSTOMER_IDS[10:] + CLOSED_ACCOUNT_IDS
    ]
    export_lines = [
        (file_name, line_no, feed, line)
        for (file_name, feed), lines in CSV_EXPORTS.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    return write_inputs(
        folder,
        (
            schemas.CUSTOMERS,
            [(customer_id, *_generate_profile(rng)) for customer_id in CUSTOMER_IDS],
        ),
        (schemas.PURCHASES, _generate_purchases(rng)),
        (schemas.ENGAGEMENT, engagement),
        (schemas.MODEL_SCORES, _generate_model_scores(rng)),
        (schemas.CUSTOMER_UPDATES, _generate_customer_updates(rng)),
        (schemas.EXPORT_LINES, export_lines),
        (schemas.SEGMENT_RULES, SEGMENT_RULES),
        (schemas.SAVED_SLICERS, SAVED_SLICERS),
        (
            schemas.ENGAGEMENT_HISTORY,
            [
                (
                    record_id,
                    rng.choice(CUSTOMER_IDS[:60] + CLOSED_ACCOUNT_IDS),
                    days_ago(rng.choice(DAY_OFFSETS)),
                    *metrics,
                )
                for record_id, (_, *metrics) in enumerate(engagement * 3)
            ],
        ),
    )
