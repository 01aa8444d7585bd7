"""Streaming queries: restarts from the checkpoint neither lose nor double count rows."""

from __future__ import annotations

import glob
import os
import re
import shutil

from pyspark.sql import functions as F
from marquee.sources.tables import read_table

from compare import as_bag


def _parts(spark, data_root, scratch, n=3):
    """Split the small ratings table into ``n`` single-file parts, copies spread across parts."""
    ratings = read_table(spark, f"{data_root}/sf0.001", "ratings")
    numbered = ratings.withColumn("_part", F.monotonically_increasing_id() % n)
    files = []
    for i in range(n):
        out = os.path.join(scratch, f"part{i}")
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/part-*.parquet")[0])
    return ratings, files


def _sessions_by_hand(rows, gap=1800):
    by_user = {}
    for user, ts in rows:
        by_user.setdefault(user, []).append(ts)
    out = []
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev <= gap:
                n += 1
            else:
                out.append((user, start, prev, n))
                start, n = t, 1
            prev = t
        out.append((user, start, prev, n))
    return out


def test_sessions_stitch_across_midnights(spark):
    from marquee.operators.sessions import session_pieces, stitch_sessions

    day = 86400
    # Made-up times: user 1 rates every 20 minutes across two midnights; user 2
    # has several pieces a day, one of which continues into the next day;
    # user 3 sits exactly on the gap boundaries; user 4 has negative times.
    times = {
        1: [day - 3 * 1200 + i * 1200 for i in range(2 * 72 + 6)],
        2: [100, 5000, day - 600, day + 500, day + 9000, 2 * day - 10, 3 * day + 5],
        3: [day - 1800, day, day + 1801, day + 3601, day + 3601],
        4: [-day - 5, -day + 1700, -3, 1797, 5000],
    }
    # A made-up hot user with many rows spread over many days.
    times[5] = [d * day + j * 600 for d in range(40) for j in range(30)]
    rows = [(u, t) for u, ts in times.items() for t in ts]
    ratings = spark.createDataFrame([(u, 1, 3, t) for u, t in rows], "user_id long, movie_id long, rating int, ts_epoch long")
    got = stitch_sessions(session_pieces(ratings)).select(
        "user_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n_ratings"
    )
    assert as_bag(got.collect()) == as_bag(_sessions_by_hand(rows))
