"""Hand-made ad log lines with known report results.

Every row is invented for the tests.  Each line is a full 25-field event with
``0`` in the positions not listed, cut to its first ``fields`` positions.
1661040000 is 2022-08-21 00:00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from clickwise.schema import EVENT_COLUMNS

D21 = dt.date(2022, 8, 21)
D22 = dt.date(2022, 8, 22)

# (batch, fields, time_log, guid, cov, campaign, location)
ROWS = [
    ("A", 25, "1661040000", "u1", "0", "100", "4"),
    ("A", 25, "1661040060", "u1", "1", "100", "4"),
    ("A", 25, "1661040120", "u2", "0", "100", "5"),
    ("A", 25, "1661040180", "u3", "1", "99", "4"),
    ("B", 25, "1661043600", "u2", "0", "99", "5"),
    ("B", 25, "1661043660", "u1", "0", "100", "4"),
    ("B", 25, "1661043720", "u4", "x", "100", "4"),
    ("B", 25, "1661043780", "u5", "0", "100", ""),
    ("B", 25, "1661043840", "u6", "0", "abc", "4"),
    ("B", 25, "1661043900", "u7", "0", "12345678901", "4"),
    ("B", 10, "1661043960", "u8", "0", None, None),
    ("B", 1, "1661044020", None, None, None, None),
    ("B", 25, "1661101200", "u9", "2", "99", "5"),
    ("B", 25, "1661126400", "u1", "0", "100", "4"),
    ("B", 25, "bad", "u1", "0", "100", "4"),
]


def line(fields: int, time_log, guid, cov, campaign, location) -> str:
    values = ["0"] * len(EVENT_COLUMNS)
    for name, v in (("time_log", time_log), ("guid", guid), ("cov", cov),
                    ("campaign", campaign), ("location", location)):
        if v is not None:
            values[EVENT_COLUMNS.index(name)] = v
    return "\t".join(values[:fields])


def lines(batches: str = "AB") -> list[tuple[str]]:
    return [(line(*r[1:]),) for r in ROWS if r[0] in batches]


EXPECTED = {
    "campaign_engagement": [
        (D22, "100", 1, 0),
        (D21, "abc", 1, 0),
        (D21, "99", 1, 2),
        (D21, "12345678901", 1, 0),
        (D21, "100", 4, 2),
        (D21, None, 0, 2),
        (None, "100", 0, 1),
    ],
    "location_engagement": [
        (D22, 4, "100", 1, 1, 0),
        (D21, 5, "99", 2, 1, 1),
        (D21, 5, "100", 1, 1, 0),
        (D21, 4, "abc", 1, 1, 0),
        (D21, 4, "99", 1, 0, 1),
        (D21, 4, "12345678901", 1, 1, 0),
        (D21, 4, "100", 4, 2, 2),
        (D21, None, "100", 1, 0, 1),
        (D21, None, None, 2, 0, 2),
        (None, 4, "100", 1, 0, 1),
    ],
    "campaign_reach": [
        (D22, "100", 1),
        (D21, "abc", 1),
        (D21, "99", 3),
        (D21, "12345678901", 1),
        (D21, "100", 4),
        (D21, None, 1),
        (None, "100", 1),
    ],
    "numeric_campaign_reach": [
        (D22, "100", 1),
        (D21, "99", 3),
        (D21, "100", 4),
        (None, "100", 1),
    ],
    "repeat_users": [(D21, 2)],
    "multi_campaign_users": [(D21, 1)],
}
