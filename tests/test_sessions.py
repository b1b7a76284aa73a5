import datetime as dt
import random

from pyspark.sql import functions as F

from tidyload.operators.sessions import gap_runs

T0 = dt.datetime(2025, 1, 1)


def brute_force(events, gap):
    out = []
    for key in sorted({k for k, _ in events}):
        times = sorted(t for k, t in events if k == key)
        run = [times[0]]
        for t in times[1:]:
            if (t - run[-1]) <= gap:
                run.append(t)
            else:
                out.append((key, run[0], run[-1], len(run)))
                run = [t]
        out.append((key, run[0], run[-1], len(run)))
    return sorted(out)


def test_runs_match_brute_force_across_many_tasks(spark):
    rng = random.Random(3)
    # Made-up failure times: one hot key with dense outages, a few quiet keys,
    # repeated timestamps and gaps of exactly the limit.
    events = [("hot", T0 + dt.timedelta(seconds=rng.choice([0, 5, 30, 31, 200]) * i // 7)) for i in range(400)]
    events += [(k, T0 + dt.timedelta(seconds=rng.randint(0, 3000))) for k in ("a", "b") for _ in range(40)]
    events += [("edge", T0), ("edge", T0 + dt.timedelta(seconds=30)), ("edge", T0 + dt.timedelta(seconds=60, microseconds=1))]
    df = spark.createDataFrame(events, "k string, t timestamp_ntz")
    runs = gap_runs(df, "k", "t", 30_000_000, tasks=7)
    got = runs.groupBy("k", "_run_id").agg(F.min("t"), F.max("t"), F.count(F.lit(1))).drop("_run_id").collect()
    assert sorted(tuple(r) for r in got) == brute_force(events, dt.timedelta(seconds=30))
