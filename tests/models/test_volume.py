from random import Random

import pytest

from loadwatch.models.volume import apply_volume_model, fit_volume_model
from tests.support import timestamp_at, load, make_loads_df, records


def get_baseline_count(time):
    return (2000 if 6 <= time.hour < 18 else 500) * (0.5 if time.weekday() >= 5 else 1)


def test_learns_daily_and_weekly_seasonality_despite_spikes(spark):
    rng = Random(5)
    times = [timestamp_at(30 * i) for i in range(48 * 21)]
    rows = [
        load(
            i,
            (
                10**6
                if i % 50 == 0
                else round(get_baseline_count(t) * rng.uniform(0.9, 1.1))
            ),
            time=t,
        )
        for i, t in enumerate(times)
    ]
    training = rows[: 48 * 14]
    held_out = [*rows[48 * 14 :], load(-1, table="newcomer")]
    model = fit_volume_model(make_loads_df(spark, training), "ingested_at")
    predictions_df = apply_volume_model(
        make_loads_df(spark, held_out), "ingested_at", model
    )

    unseen_table_row, *known_table_rows = records(predictions_df.orderBy("row_id"))
    assert (unseen_table_row["expected_count"], unseen_table_row["flagged"]) == (
        None,
        False,
    )
    for row in known_table_rows:
        assert row["expected_count"] == pytest.approx(
            get_baseline_count(row["ingested_at"]), rel=0.07
        )
    assert all(row["flagged"] for row in known_table_rows if row["row_id"] % 50 == 0)
    assert sum(row["flagged"] for row in known_table_rows) < 0.15 * len(
        known_table_rows
    )


def test_daily_seasonality_shrinkage_decreases_with_sample_size(spark):
    sizes = [20, 40, 76, 80, 400]
    rows = [
        load(
            n,
            500 if n % 4 else 100,
            table=f"{size:03}",
            time=timestamp_at(hours=n % 4 * 6),
        )
        for size in sizes
        for n in range(size)
    ]
    model = fit_volume_model(make_loads_df(spark, rows), "ingested_at").orderBy(
        "table_name"
    )
    night_levels = [dict(row["levels"])[0] for row in records(model)]
    assert (
        night_levels == sorted(night_levels, reverse=True)
        and 100 < night_levels[-1] < night_levels[0] < 125
    )
