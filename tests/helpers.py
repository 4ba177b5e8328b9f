"""Small input tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from bayesmill.sources.tables import MAIL_FILES_SCHEMA, STOP_LISTS_SCHEMA

T0 = dt.datetime(2026, 1, 1)


def mail_files(spark, files, root="mailcorpus/bare"):
    """files: list of (relative path, body) or (relative path, body, modified_at)."""
    rows = []
    for f in files:
        path, body = f[0], f[1]
        ts = f[2] if len(f) > 2 else T0
        rows.append((f"{root}/{path}", ts, len(body or ""), None, body))
    return spark.createDataFrame(rows, MAIL_FILES_SCHEMA)


def stop_lists(spark, lines, name="x"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)], STOP_LISTS_SCHEMA)


# A made-up mini corpus worked by hand: test fold part1, stop list 'the', 4 buckets.
MINI = [
    ("part1/spmsg1.txt", "Win prizes, WIN!"), ("part1/msg1.txt", "the meeting notes"),
    ("part2/spmsg1.txt", "free cash cash"), ("part2/msg2.txt", "meeting meeting agenda meeting"),
    ("part2/msg3.txt", "The the"), ("part3/spmsg2.txt", "cash win"), ("part3/msg4.txt", "agenda"),
    ("part4/spmsg3.txt", "free cash prize"), ("part4/msg5.txt", "meeting notes"),
]
