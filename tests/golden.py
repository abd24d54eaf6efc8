"""A hand-sized set of source tables with the awkward rows the jobs must handle.

All rows are made up for the tests: a member named "Nan", null and empty
names, a null sign-up date, a leap day, ratings that are null, reviews of an
unknown business, out-of-range extraction buckets, a friendship of an unknown
member, shared locations, repeated and empty category labels, a check-in of
an unnamed business.
"""

from __future__ import annotations

import datetime as dt

from starmart.schemas import source_schema


def _ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)


def _d(day: str | None):
    return None if day is None else dt.date.fromisoformat(day)


MEMBERS = [
    ("u1", "Ana", "2015-03-01", 10, 2),
    ("u2", "Nan", "2015-03-01", 0, 0),
    ("u3", None, "2016-01-01", 1, 1),
    ("u4", "Zoé", "2016-02-29", None, 5),
    ("u5", "", "2017-12-31", 3, 0),
    ("u6", "Bo", None, 0, 0),
]
REVIEWS = [
    ("b1", "u1", "2018-01-01", 5, 0),
    ("b1", "u1", "2018-03-31", 3, 13),
    ("b2", "u1", "2018-04-01", 1, 14),
    ("b1", "u1", "2019-06-01", 4, 99),
    ("b1", "u2", "2018-02-01", 1, 100),
    ("b2", "u3", "2018-05-01", 4, None),
    ("b3", "u4", "2020-12-31", None, -1),
    ("b9", "u5", "2018-07-01", 3, 50),
]
ELITE = [("u1", 2018), ("u1", 2020), ("u3", 2018), ("u4", 2020), ("u5", 2019)]
FRIENDS = [("u1", "u2", 0), ("u1", "u4", 0), ("u9", "u1", 1)]
BUSINESSES = [
    ("b1", "Forno", "1 A St", "Alder", "01000", 45.5, 4.75, 40, "Pizza, Bars"),
    ("b2", "Kiosk", "2 A St", "Alder", "01000", 45.5, 4.75, 7, "Food, Food"),
    ("b3", "", "3 B St", "Birch", None, 43.5, 7.25, 1, None),
    ("b4", None, "4 C St", "Cedar", "57000", 49.0, 6.25, 0, ""),
]
CHECKINS = [
    ("b1", "2018-01-01 10:00:00, 2018-04-02 11:30:00"),
    ("b3", "2020-12-31 23:59:59"),
    ("b4", "2019-05-05 08:00:00"),
]


def frames(spark) -> dict:
    members = spark.createDataFrame(
        [(u, n, _d(s), 1, useful, 0, 0, fans, 3.5) for u, n, s, useful, fans in MEMBERS],
        source_schema("members"),
    )
    reviews = spark.createDataFrame(
        [(f"r{i}", u, b, stars, 0, 0, 0, "ok", _ts(day), sp)
         for i, (b, u, day, stars, sp) in enumerate(REVIEWS)],
        source_schema("reviews"),
    )
    elite = spark.createDataFrame(ELITE, source_schema("elite_years"))
    friends = spark.createDataFrame(FRIENDS, source_schema("friendships"))
    businesses = spark.createDataFrame(
        [(b, n, a, c, "ST", p, la, lo, 4.0, rc, 1, cat, None)
         for b, n, a, c, p, la, lo, rc, cat in BUSINESSES],
        source_schema("businesses"),
    )
    checkins = spark.createDataFrame(CHECKINS, source_schema("checkins"))
    return {"members": members, "reviews": reviews, "elite_years": elite, "friendships": friends,
            "businesses": businesses, "checkins": checkins}
