"""Edge-case rows for the input tables. All rows are synthetic test data, including the malformed ones."""

from datetime import UTC, datetime, timedelta

NAN = float("nan")
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)
WEEK = timedelta(days=7)
MONTH = timedelta(days=30)

EDGE_CASE_ROWS = {
    "businesses": [
        ("nan", "No place", "Restaurants", NAN, 10.0),
        ("infinite", None, "Thai, Restaurants", 10.0, float("inf")),
        ("half-null", "", "Restaurants,,  Thai ,Thai,\tThai", None, 10.0),
        ("swapped", "Swapped", "Italian, Restaurants", -115.3, 36.2),
        ("lower-case", "Lower", "italian, restaurants", 36.2, -115.3),
        ("date-line-east", "East", "007, Restaurants", -16.5, 179.99),
        ("date-line-west", "West", "寿司, Restaurants", -16.5, -179.99),
        ("pole-a", "Pole", "Restaurants", 89.999, 0.0),
        ("pole-b", "Pole", "Restaurants", 89.999, 180.0),
        ("pole-c", "Pole", "Restaurants", 90.0, -70.0),
        ("", 'A "quoted",\nname\\', "Italian, Restaurants", 36.21, -115.29),
        ("Ünïcode", "Ü", "Northern Italian, Italian, Restaurants", 36.2, -115.3),
        ("same-id", "Also a user", "Pizza, Restaurants", -0.0, 0.0),
        *(
            (f"food-court-{i}", "Stall", "Snacks, Restaurants", 36.205, -115.305)
            for i in range(12)
        ),
    ],
    "business_feed": [
        (10**6 + i, "awkward.csv", line)
        for i, line in enumerate(
            [
                'new-1,"Say ""hi"", twice","Thai, Restaurants",90,-180',
                'new-1,"",,,',
                'new-1,Stray"quote,Thai,1,2',
                'new-2,"Closed"early,Thai,1,2',
                '"",No id,Thai,1,2',
                'new-3,Back\\slash,"Ends in \\","-0.5","007.50"',
                "new-4,Too far,Thai,90.0001,2",
                "new-5,Exponent,Thai,1e1,2",
                "new-6,Bare point,Thai,1.,.5",
                "new-7,Padded,Thai, 1,2",
                "new-8,Line feed,Thai,1,2\n",
                "new-9,Other digits,Thai,١,2",
                ' new-10 ,"Two\nlines", Thai ,,5',
                f'new-11,"{"long " * 20_000}{chr(34) * 20_000}",Thai,1,2',
                ",,,,",
                " ",
                '"',
                "nan,Found after all,Restaurants,1,2",
            ]
        )
    ],
    "reviews": [
        (
            "negations",
            "same-id",
            "same-id",
            "Not very good. Never not bad. It isn't GREAT. Not. Good",
            2,
            NEW_YEAR,
        ),
        (
            "negations",
            "same-id",
            "same-id",
            "Not very good. Never not bad. It isn't GREAT. Not. Good",
            2,
            NEW_YEAR,
        ),
        (
            "blank",
            "same-id",
            "Ünïcode",
            " .\t.\x0b\f\r\n.é .",
            6,
            NEW_YEAR - ONE_MICROSECOND,
        ),
        ("control", "", "Ünïcode", "\x00.\x1c. ?! .", -1, NEW_YEAR + WEEK),
        (
            "plurals",
            "",
            "",
            "Ties pies fries glass bus gas's 4.50 2nd o'clock 'quoted' rock'n'roll",
            5,
            NEW_YEAR,
        ),
        (
            "accents",
            "",
            "",
            "The café wasn’t goöod. Kebab!",
            None,
            NEW_YEAR + WEEK + ONE_MICROSECOND,
        ),
        (
            "linked",
            None,
            "",
            "Zorful and yibous and wexive and good. Zorful and zorful",
            3,
            NEW_YEAR,
        ),
        ("adrift", None, "", "Quomless and vurpable.", 3, NEW_YEAR),
        (
            "endless",
            "same-id",
            None,
            "great pizza and slow service " * 2000,
            4,
            NEW_YEAR,
        ),
        (
            "before-1970",
            "loner",
            "lone-place",
            "Fine.",
            3,
            datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        ),
        ("sushi", "loner-2", "date-line-west", None, 0, NEW_YEAR),
        ("agent", "loner-2", "date-line-east", "", 1, NEW_YEAR),
    ],
    "review_changes": [
        (10**6 + 1, "plurals", True, None, None, None, None, NEW_YEAR, NEW_YEAR + WEEK),
        (
            10**6 + 2,
            "plurals",
            False,
            "",
            "",
            "Too late to count.",
            1,
            NEW_YEAR,
            NEW_YEAR,
        ),
        (10**6 + 3, "negations", True, None, None, None, None, NEW_YEAR, NEW_YEAR),
        (
            10**6 + 4,
            "negations",
            False,
            None,
            "pole-a",
            "Revived and awful.",
            0,
            None,
            NEW_YEAR,
        ),
        (
            10**6 + 5,
            "before-1970",
            True,
            "loner",
            "lone-place",
            "Deleted with values.",
            5,
            NEW_YEAR,
            NEW_YEAR,
        ),
        (10**6 + 6, "never-seen", True, None, None, None, None, None, NEW_YEAR),
        (10**6 + 7, "accents", False, "", "", "...", 2, NEW_YEAR, NEW_YEAR),
    ],
    "noun_sentences": [
        ("odd-nouns", 9, None, "no-terms", None, None, "Food"),
        ("odd-nouns", 10, "", "no-terms", [None, "", " ", "12", "x"], NAN, "price"),
        (
            "odd-nouns",
            11,
            "",
            "",
            ["24/7", "2nd", "12 PIZZA\t34", "wi_fi", "crêpe", "Kebab", "1 2"],
            6.0,
            None,
        ),
        ("odd-nouns", 100, "", None, ["pizza"] * 3000 + ["waiter"], 1.0, ""),
        ("reordered", 0, "", "", ["Waiter", "pizza", "bill"], 2.0, "service"),
        ("reordered", 1, "", "", ["BILL", "waiter", "Pizza"], 2.0, None),
    ],
    "scored_sentences": [
        ("gap-1", 0, "", "", 3, 2.0, NEW_YEAR - MONTH),
        ("gap-2", 0, "same-id", "", 4, 1.0, NEW_YEAR),
        ("gap-3", 0, "", "", 3, 1.5, NEW_YEAR + MONTH),
        ("gap-4", 0, "", "", 3, 1.5, NEW_YEAR + 2 * MONTH + ONE_MICROSECOND),
        ("eve", 0, "same-id", "same-id", -7, 5.0, NEW_YEAR - ONE_MICROSECOND),
        ("eve", 1, "same-id", "same-id", 2, NAN, NEW_YEAR - ONE_MICROSECOND),
        ("eve", 2, "same-id", "same-id", 2, 5.5, NEW_YEAR - ONE_MICROSECOND),
        (
            "before-1970",
            0,
            "loner",
            "Ünïcode",
            99,
            3.25,
            datetime(1969, 12, 28, 23, tzinfo=UTC),
        ),
    ],
    "recommendation_requests": [
        (10**6 + 1, "", "Italian", "Nevada", NEW_YEAR),
        (10**6 + 2, "", "Italian(", "Nevada", NEW_YEAR + ONE_MICROSECOND),
        (10**6 + 3, "loner", "", "Nevada", NEW_YEAR),
        (10**6 + 4, "loner", "[", "nevada", datetime(1969, 12, 30, tzinfo=UTC)),
    ],
    "gazetteer": [
        (10**6 + 1, "Dateline", -16.4, 179.5),
        (10**6 + 3, "Arctic", 89.5, 45.0),
        (10**6 + 2, None, 89.5, 45.0),
    ],
    "lexicon": [
        ("50", "ADJ", None, 0.0, None, 0.0),
        ("o'clock", "NOUN", None, -1.0, 1.0, 2.0),
    ],
    "stop_words": [
        ("pie", "opinion"),
        ("pie", "opinion"),
        ("pizza", "some other list"),
    ],
    "tagged_sentences": [
        (
            10**6 + 1,
            "train",
            [
                None,
                {"token": None, "pos": "NOUN"},
                {"token": "Pie", "pos": "?", "lemma": "PIE"},
            ],
        ),
        (
            10**6 + 2,
            "test",
            [
                None,
                {"token": "Pie"},
                {"token": None},
                {"token": ""},
                {"token": "Ünïcode"},
            ],
        ),
    ],
    "topic_terms": [(12, "glass", 0.5), (12, "bus", 0.0), (-1, "glass", 0.5)],
}
