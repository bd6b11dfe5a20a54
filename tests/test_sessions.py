"""Sessionization gives the same result regardless of how reviews are split across batches."""

import random
from datetime import datetime, timedelta

from playatlas.operators.sessions import merge_sessions, session_fragments
from tests.support import make_table_df, collect_sorted_tuples

GAP = timedelta(minutes=30)


def reference_sessions(steamid, timestamps):
    sessions = []
    for ts in sorted(timestamps):
        if sessions and ts - sessions[-1][-1] <= GAP:
            sessions[-1].append(ts)
        else:
            sessions.append([ts])
    return [
        (steamid, session[0], session[-1], len(session), len(session))
        for session in sessions
    ]


def test_partial_sessions_merge_across_batches_and_months(spark):
    """Reviewer 1 has a session spanning all of February; the other reviewers post near the month boundary."""
    rng = random.Random(4)
    month_start = datetime(2024, 2, 1)
    long_session = [(1, month_start + step * GAP) for step in range(-10, 1500)]
    late_reviews = [
        (1, datetime(2024, 2, 14, 12, 7)),
        (1, datetime(2024, 3, 2)),
        (1, datetime(2024, 3, 20)),
    ]
    other_reviews = [
        (rng.randint(2, 30), month_start + timedelta(minutes=10 * rng.randint(-12, 12)))
        for _ in range(200)
    ]
    batches = [long_session + other_reviews[:100], late_reviews + other_reviews[100:]]

    def sessionize(batch):
        rows = [
            {"author": {"steamid": author}, "timestamp_created": ts, "voted_up": False}
            for author, ts in batch
        ]
        return merge_sessions(session_fragments(make_table_df(spark, "reviews", rows)))

    expected = [
        session
        for steamid in range(1, 31)
        for session in reference_sessions(
            steamid,
            [ts for batch in batches for author, ts in batch if author == steamid],
        )
    ]
    assert (
        collect_sorted_tuples(
            merge_sessions(sessionize(batches[0]).union(sessionize(batches[1])))
        )
        == expected
    )
