"""Small synthetic test tables that cover edge cases."""

import random
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from starcast.sources.tables import SCHEMAS
from tests.frames import make_arrow_table

TITLES = (
    "Alpha (1995)",
    "Beta, The (2019)",
    "Gamma (2030)",
    "Delta (1995-1997)",
    "Room 12345",
    "Trailing (2001) ",
    "Wide （２０２２）",
    "Unsure (199?)",
    "Signed (+199)",
    "Emoji 2005🎬",
    "1999",
    "",
    None,
)
GENRES = (
    "Caper",
    "Caper|Farce",
    "Farce|Caper",
    "caper",
    "Caper ",
    "Caper|Caper|",
    " | ",
    "Féerie",
    "",
    None,
)
BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def build() -> dict[str, list[tuple]]:
    """Return tables with hot keys, duplicates, nulls, unknown and 64-bit IDs, ties and late events."""
    rng = random.Random(11)
    movie_ids = [*range(1, 31), 2**32 + 1, 2**62, -7]
    user_ids = [*range(1, 41), 2**32 + 1, 2**62 + 1, -7]
    timestamps = [
        -1,
        946684799,
        946684800,
        2**31,
        *(rng.randrange(1_500_000_000, 1_620_000_000) for _ in range(200)),
    ]

    def make_rating(user_pool: list[int], movie_pool: list[int]) -> tuple:
        user_id, movie_id = (
            ids[0] if rng.random() < 0.3 else rng.choice(ids)
            for ids in (user_pool, movie_pool)
        )
        rating = min(10, 1 + user_id % 4 + movie_id % 5 + rng.randrange(4)) / 2
        return (
            user_id,
            movie_id,
            None if rng.random() < 0.04 else rating,
            rng.choice(timestamps),
        )

    movies = [
        (movie_id, TITLES[i % len(TITLES)], rng.choice(GENRES))
        for i, movie_id in enumerate([*movie_ids, 500, 501])
    ]
    ratings = [make_rating(user_ids, [*movie_ids, 900, 901]) for _ in range(1400)]
    ratings += [make_rating([1000 + i], movie_ids) for i in range(60)] + [
        make_rating(user_ids, [2000 + i]) for i in range(60)
    ]
    ratings += [(3000 + i, 3000 + i, 2.5, timestamps[i]) for i in range(30)] + [
        (4000, 500, None, 0)
    ]
    ratings += rng.choices(ratings, k=500) + [(2, 2, 4.0, timestamps[5])] * 150

    feed = [
        (
            event_id,
            *make_rating(
                [*user_ids, 4000, *range(5000, 5010)], [*movie_ids, 500, 7000]
            ),
            _random_timestamp(rng, 40 * 24),
        )
        for event_id in range(400)
    ]
    updates = [
        (
            update_id,
            rng.choice([*movie_ids[:12], 8000, 8001]),
            rng.choice(TITLES),
            rng.choice(GENRES),
            _random_timestamp(rng, 3),
        )
        for update_id in range(40)
    ]
    updates.append((40, *movies[20], BASE_TIME))
    requests = [
        (
            request_id,
            rng.choice([*user_ids, None, 9000]),
            rng.choice([*movie_ids, 500, 900, 9000]),
            rng.choice(timestamps),
        )
        for request_id in range(300)
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_feed": feed + rng.choices(feed, k=80),
        "movie_updates": updates + rng.choices(updates, k=10),
        "score_requests": requests,
    }


def write(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write each table as a Parquet directory and return the data directory path."""
    for table_name, rows in tables.items():
        append_table_file(data_dir, table_name, rows)
    return str(data_dir)


def append_table_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append the rows to a table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def _random_timestamp(rng: random.Random, hours: int) -> datetime:
    return BASE_TIME + timedelta(hours=rng.randrange(hours))
