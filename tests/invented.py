"""Generate a small synthetic dataset for tests. All names, emails and passwords are fake.

Values are sampled from small pools, so ties, boundary timestamps, orphaned foreign keys and collisions
are common. Rentals are skewed: one customer accounts for a third and one inventory item for a fifth.
"""

import random
from datetime import datetime, timedelta

from reelworks.sources.layouts import LAYOUTS, Field
from tests.support import table

_BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2004-12-01",
        "2005-01-01",
        "2005-01-31",
        "2005-04-03 02:30",
        "2005-06-01",
        "2005-07-01",
        "2005-08-01",
        "2005-09-01",
        "2005-10-30 01:30",
        "2005-12-01",
        "2006-01-01",
        "2006-02-15",
        "2006-02-22",
    )
]
_TIME_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 0, -0.000001, 0.5, 3600, 86400, 3 * 86400, 7 * 86400, -7 * 86400)
]
_TITLES = [
    "Storm",
    "storm ",
    "null",
    "",
    'Say "when"',
    "a,b",
    "{x}",
    "back\\slash",
    "Éclair",
    "�",
    "🎬",
    "Keeper",
]
_NAMES = ["Ann", "mARY ann", "LEE", "élan", "Жанна", "", "d'Or "]

# Valid and invalid raw field values for each data type.
_FIELD_VALUES = {
    "bigint": (
        ["1", "2", "3", "4", "5", "6", "07", "8", "-1"],
        ["+1", " 1", "1.0", "9223372036854775808", "١"],
    ),
    "int": (
        ["1900", "1901", "2000", "2005", "2155", "2156"],
        ["2147483648", "1e3", ""],
    ),
    "smallint": (["3", "32767", "-32768"], ["32768", "3\\n"]),
    "decimal(4,2)": (["4.99", "4", "-0.5", "099.99"], ["100", "4.999", ".5", "4."]),
    "decimal(5,2)": (["999.99", "2.99", "-2.9", "0"], ["1000.00", "1,5"]),
    "boolean": (["t", "f"], ["T", "true", "\\t"]),
    "date": (
        ["2004-02-29", "2005-12-31"],
        ["2005-02-29", "2005-04-31", "2005-1-1", "2005-01-01 "],
    ),
    "timestamp_ntz": (
        [
            "2005-04-03 02:30:00",
            "2005-04-03 02:30:00.000",
            "2004-02-29 23:59:59.5",
            "2005-05-31 00:00:00.123456",
        ],
        [
            "2005-01-01",
            "2005-01-01 24:00:00",
            "2005-01-01 00:00:60",
            "2005-01-01 00:00:00.1234567",
        ],
    ),
    "binary": (["\\\\x", "\\\\x0aFF"], ["\\x0a", "\\\\x0", "\\\\xzz"]),
    "array<string>": (
        [
            "{}",
            "{a,a}",
            '{NULL,"NULL",nUll,""}',
            '{"a, {b}","c\\\\"d\\\\\\\\"}',
            '{"x\\ny",é}',
        ],
        ["{a,}", "{a b}", '{"a}', "a", "{{a}}"],
    ),
    "string": (
        [
            "Ann",
            "",
            "a\\tb\\\\n",
            "\\\\N",
            "\\q\\b\\f\\v\\r",
            "ends\\",
            "🎬" * 16,
            ' "x", ',
        ],
        ["y" * 256],
    ),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice, randint = rng.choice, rng.randint

    def choose_with_probability(probability: float, value, default):
        return value if rng.random() < probability else default

    def generate_rental() -> dict:
        rental_date = choice(_BOUNDARY_TIMESTAMPS) + choice(_TIME_OFFSETS)
        return {
            "rental_date": rental_date,
            "inventory_id": choose_with_probability(0.2, 1, randint(1, 63)),
            "customer_id": choose_with_probability(0.33, 1, randint(2, 28)),
            "return_date": choose_with_probability(
                0.08, None, rental_date + choice(_TIME_OFFSETS) + choice(_TIME_OFFSETS)
            ),
            "staff_id": randint(1, 3),
        }

    rentals = [generate_rental() for _ in range(400)]
    for _ in range(3):
        clone_customer_id = choose_with_probability(0.5, 29, 30)
        rentals += [
            row | {"customer_id": clone_customer_id}
            for row in rentals
            if row["customer_id"] == 2
        ]

    payments = []
    for rental_id, rental in enumerate([*rentals, generate_rental()], 1):
        for _ in range(0 if rental["customer_id"] == 3 else choice([0, 1, 1, 1, 2, 3])):
            payments.append(
                {
                    "rental_id": rental_id,
                    "customer_id": choose_with_probability(
                        0.1, randint(1, 40), rental["customer_id"]
                    ),
                    "amount": choice(["5.00", "5.00", "5.00", "2.99", "0.00", "-2.99"]),
                    "payment_date": rental["rental_date"]
                    + choice(_TIME_OFFSETS)
                    + choice(_TIME_OFFSETS[:5]),
                    "staff_id": randint(1, 3),
                }
            )

    changes = []
    for change_id in range(1, 150):
        row_image = choose_with_probability(
            0.3, choice(rentals[:9]), generate_rental()
        ) | {"rental_id": len(rentals) + randint(-25, 25)}
        row_image = {
            column: choose_with_probability(0.08, None, value)
            for column, value in row_image.items()
        }
        changes.append(
            row_image
            | {"change_id": change_id, "load_hour": datetime(2006, 3, 1, randint(0, 9))}
        )
    changes += rng.sample(changes, 20)
    rng.shuffle(changes)

    def generate_raw_value(field: Field) -> str:
        valid_values, invalid_values = (
            (["G", "PG-13"], ["g", "X"])
            if field.domain == "rating"
            else _FIELD_VALUES[field.type]
        )
        return choose_with_probability(
            0.03,
            "\\N",
            choice(choose_with_probability(0.05, invalid_values, valid_values)),
        )

    dump_lines = []
    for name, layout in LAYOUTS.items():
        for file_index in range(2):
            for line_index in range(30):
                text = "\t".join(map(generate_raw_value, layout.fields))
                text = choose_with_probability(
                    0.05, choice(["", text + "\t", text[:5]]), text
                )
                text = "\\." if file_index and line_index in (25, 28) else text
                dump_lines.append(
                    (f"{name}_{file_index}.dat", name, text + choice(["", "\r"]))
                )

    descriptions = [
        None,
        "",
        "The STORM-keeper's\tstorm",
        "storms keeper",
        "é 5.1 of the 中文",
    ]
    return {
        "rental": rentals,
        "payment": payments,
        "rental_feed": changes,
        "dump_line": table(
            "file_name table_name line", *dump_lines, ("notes.dat", "notes", "1")
        ),
        "inventory": table(
            "film_id store_id", *((randint(1, 32), randint(1, 5)) for _ in range(60))
        ),
        "film": [
            {
                "title": choice(_TITLES),
                "description": choice(descriptions),
                "rental_duration": randint(0, 7),
                "rental_rate": choice(["2.99", "5.00", "0.00"]),
                "special_features": choose_with_probability(
                    0.2, None, [choice([None, *_TITLES]) for _ in range(randint(0, 3))]
                ),
            }
            for _ in range(30)
        ],
        "film_category": [
            {
                "film_id": film_id,
                "category_id": category_id,
                "name": choose_with_probability(0.1, "Alias", "NNHÉ"[category_id]),
            }
            for film_id in range(1, 33)
            for category_id in rng.sample(range(4), randint(0, 3))
        ],
        "film_actor": [
            {"film_id": film_id, "actor_id": actor_id}
            for film_id in range(1, 33)
            for actor_id in rng.sample(range(2, 12), randint(0, 5))
        ],
        "actor": table(
            "first_name last_name",
            *((choice(_NAMES), choice(_NAMES[:3])) for _ in range(9)),
        ),
        "store_customer": [
            {
                "customer_id": customer_id,
                "store_id": randint(1, 5),
                "address_id": randint(1, 9),
                "email": choice([None, None, "", "a@example.test", "A@example.test"]),
                "activebool": customer_id % 3 > 0,
                "create_date": f"2004-01-0{randint(1, 4)}",
                "last_update": choice([None, "2005-01-01"]),
                "active": choice([None, 0, 1]),
            }
            for customer_id in range(1, 50)
            if customer_id not in (4, 5)
        ],
        "store": table("address_id", 1, 2, 3, 9),
        "address": table("city postal_code", *zip("AABCDEFG", [None, "", "007"] * 3)),
    }
