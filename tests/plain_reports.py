"""Pure-Python reference implementations of the report jobs, evaluated on the edge-case tables.

Each generator is named after its job and yields the expected rows as tuples in the job's column order.
"""

import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from functools import cache
from itertools import combinations, permutations
from operator import itemgetter
from statistics import fmean, stdev

from tests import brute_force, odd_tables

FACTORS = ("movie_id", "user_id", "genres", "movie_age")
COUNT_FACTORS = ("user_count", "movie_count")
LAMBDAS = [step / 4 for step in range(41)]
TABLES = odd_tables.build()
MOVIES_BY_ID = {
    movie_id: (title, genres) for movie_id, title, genres in TABLES["movies"]
}
get_rating_fields = itemgetter("user_id", "movie_id", "rating", "ts")


class ReferenceModel:
    """Reference additive model. With multiple ``passes``, each effect is backfitted against all the others."""

    def __init__(self, train, factors=FACTORS, lam=4.75, mu=None, passes=1):
        self.mu = mu or mean_rating(train)
        self.effects = {}
        for factor in factors * passes:
            self.effects[factor] = {}
            self.effects[factor] = {
                value: sum(row["rating"] - self.known_part(row) for row in rows)
                / (len(rows) + lam)
                for value, rows in group_rows(train, factor)
            }

    def known_part(self, row):
        return self.mu + sum(
            effects.get(row[factor], 0) for factor, effects in self.effects.items()
        )

    def missing(self, row):
        return [
            factor
            for factor, effects in self.effects.items()
            if row[factor] not in effects
        ]

    def predict(self, row):
        return self.mu if self.missing(row) else self.known_part(row)

    def score(self, rows):
        return sum(bool(self.missing(row)) for row in rows), rmse(rows, self.predict)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups.items()


def mean_rating(rows):
    return fmean(row["rating"] for row in rows)


def rmse(rows, predict):
    return math.sqrt(fmean((row["rating"] - predict(row)) ** 2 for row in rows))


def summarize_ratings(rows, *ids):
    rating_stddev = stdev(row["rating"] for row in rows) if len(rows) > 1 else None
    return (
        len(rows),
        *(len({row[column] for row in rows}) for column in ids),
        mean_rating(rows),
        rating_stddev,
    )


def to_nullable_string(value):
    return None if value is None else str(value)


def build_feature_row(user_id, movie_id, rating, ts, *entry):
    title, genres = entry or MOVIES_BY_ID.get(movie_id, (None, None))
    rated_at = datetime.fromtimestamp(ts, UTC)
    year_match = re.search(r"(?s)([0-9]{4}).\Z", title or "")
    row = {
        "user_id": user_id,
        "movie_id": movie_id,
        "rating": rating,
        "ts": ts,
        "title": title,
        "genres": genres,
    }
    calendar_features = {
        "rating_year": rated_at.year,
        "rating_month": rated_at.month,
        "rating_hour": rated_at.hour,
    }
    return (
        row
        | calendar_features
        | {"movie_age": year_match and rated_at.year - int(year_match[1])}
    )


def with_rating_counts(rows, source_rows):
    user_counts, movie_counts = (
        Counter(row[column] for row in source_rows)
        for column in ("user_id", "movie_id")
    )
    return [
        row
        | {
            "user_count": user_counts[row["user_id"]],
            "movie_count": movie_counts[row["movie_id"]],
        }
        for row in rows
    ]


@cache
def rated():
    return [build_feature_row(*row) for row in TABLES["ratings"] if row[2] is not None]


@cache
def rated_events():
    return sorted(
        {event for event in TABLES["rating_feed"] if event[3] is not None},
        key=itemgetter(5, 0),
    )


@cache
def splits():
    feature_splits = (
        [build_feature_row(*row) for row in rows.elements()]
        for rows in brute_force.three_way_split(TABLES["ratings"])
    )
    return [with_rating_counts(rows, rows) for rows in feature_splits]


def yearly_backtest():
    for year, test in sorted(group_rows(rated(), "rating_year"))[1:]:
        train = [row for row in rated() if row["rating_year"] < year]
        yield year, len(train), len(test), *ReferenceModel(train).score(
            test
        ), ReferenceModel(train, ()).score(test)[1]


def bucket(row, seed, n_buckets):
    return (
        int(brute_force.make_hash_sort_key(seed)(get_rating_fields(row))[0][:8], 16)
        % n_buckets
    )


def learning_curve():
    train, test, _ = splits()
    for tenths in range(1, 11):
        train_subset = [row for row in train if bucket(row, 5, 10) < tenths]
        yield tenths, len(train_subset), *ReferenceModel(train_subset).score(test)


def cross_validate_lambda():
    folds = dict(group_rows(splits()[0] + splits()[1], lambda row: bucket(row, 4, 5)))
    train_by_fold = {
        fold: [row for other, rows in folds.items() if other != fold for row in rows]
        for fold in folds
    }
    for lam in LAMBDAS:
        fold_rmses = [
            ReferenceModel(train_by_fold[fold], lam=lam).score(rows)[1]
            for fold, rows in folds.items()
        ]
        yield lam, len(fold_rmses), fmean(fold_rmses), stdev(fold_rmses)


def factor_subset_search():
    train, test, _ = splits()
    for subset in (
        subset for size in range(1, 5) for subset in combinations(FACTORS, size)
    ):
        yield "+".join(subset), *ReferenceModel(train, subset).score(test)


def factor_order_search():
    train, test, _ = splits()
    for order in permutations(FACTORS):
        yield ">".join(order), ReferenceModel(train, order).score(test)[1]


def model_gain_significance():
    train, test, _ = splits()
    for factors in [FACTORS[:size] for size in range(1, 5)] + [
        (*FACTORS, factor) for factor in COUNT_FACTORS
    ]:
        baseline, model = ReferenceModel(train, factors[:-1], 0), ReferenceModel(
            train, factors, 0
        )
        gains = [
            rmse([row], baseline.predict) ** 2 - rmse([row], model.predict) ** 2
            for row in test
        ]
        std_error = stdev(gains) / math.sqrt(len(gains))
        yield factors[-1], ("mean", *factors)[-2], len(gains), fmean(
            gains
        ), std_error, fmean(gains) / std_error


def count_models_from_train():
    train, test, _ = splits()
    for factor in COUNT_FACTORS:
        model = ReferenceModel(train, (*FACTORS, factor), 0)
        yield factor, "test", *model.score(test)
        yield factor, "train", *model.score(with_rating_counts(test, train))


def fit_count_effects():
    model = ReferenceModel(splits()[0], lam=0)
    for factor in COUNT_FACTORS:
        for value, rows in group_rows(splits()[0], factor):
            yield factor, value, len(rows), fmean(
                row["rating"] - model.predict(row) for row in rows
            )


def shrinkage_by_support():
    models = ReferenceModel(rated(), lam=0), ReferenceModel(rated())
    for factor in FACTORS:
        value_counts = Counter(row[factor] for row in rated())
        for support, entries in group_rows(
            value_counts.items(), lambda entry: 2 ** int(math.log2(entry[1]))
        ):
            mean_abs_effects = (
                fmean(abs(model.effects[factor][value]) for value, _ in entries)
                for model in models
            )
            yield factor, support, len(entries), sum(
                count for _, count in entries
            ), *mean_abs_effects


def backfit_effects():
    for factor, effects in ReferenceModel(rated(), passes=10).effects.items():
        for value, rows in group_rows(rated(), factor):
            yield factor, to_nullable_string(value), len(rows), effects[value]


def error_by_segment():
    model = ReferenceModel(splits()[0])
    for segment in (
        "genres",
        "movie_age",
        "rating_year",
        "rating_month",
        "rating_hour",
    ):
        for value, rows in group_rows(splits()[1], segment):
            bias = fmean(map(model.predict, rows)) - mean_rating(rows)
            yield segment, to_nullable_string(value), len(rows), bias, rmse(
                rows, model.predict
            )


def prediction_calibration():
    model = ReferenceModel(splits()[0])
    for bin_start, rows in group_rows(
        splits()[1], lambda row: math.floor(2 * round(model.predict(row), 9)) / 2
    ):
        yield bin_start, len(rows), fmean(map(model.predict, rows)), mean_rating(
            rows
        ), rmse(rows, model.predict)


def fallback_audit():
    model = ReferenceModel(splits()[0])
    for missing_factors, rows in group_rows(
        splits()[1], lambda row: "+".join(model.missing(row)) or "none"
    ):
        yield missing_factors, len(rows), rmse(rows, model.predict), rmse(
            rows, model.known_part
        )


def split_balance_report():
    train = [get_rating_fields(row) for row in splits()[0]]
    users = {row[0] for row in train}
    movies = {row[1] for row in train}
    pairs = {row[:2] for row in train}
    for split_name, rows in zip(("train", "test", "validation"), splits()):
        flags = [
            (row[0] not in users, row[1] not in movies, row[:2] in pairs)
            for row in map(get_rating_fields, rows)
        ]
        yield split_name, *summarize_ratings(rows, "user_id", "movie_id"), *map(
            sum, zip(*flags)
        )


def rating_quality_audit():
    rows = TABLES["ratings"]
    matched_rows = [build_feature_row(*row) for row in rows if row[1] in MOVIES_BY_ID]
    yield (
        len(rows),
        len(rows) - len(rated()),
        len(rows) - len(set(rows)),
        sum(
            n_versions > 1
            for n_versions in Counter(row[:2] for row in set(rows)).values()
        ),
        len(rows) - len(matched_rows),
        sum(not row["genres"] for row in matched_rows),
        sum(row["movie_age"] is None for row in matched_rows),
        sum((row["movie_age"] or 0) < 0 for row in matched_rows),
        len(MOVIES_BY_ID.keys() - {row["movie_id"] for row in rated()}),
    )


def genre_label_profile():
    rows_by_label = defaultdict(list)
    for row in rated():
        for label in {
            token.strip(" ") for token in (row["genres"] or "").split("|")
        } - {""} or {None}:
            rows_by_label[label].append(row)
    for label, rows in rows_by_label.items():
        yield label, *summarize_ratings(rows, "movie_id", "user_id")


def top_movies_per_genres():
    model = ReferenceModel(rated(), ("movie_id",))
    for genres, rows in group_rows(
        (row for row in rated() if row["movie_id"] in MOVIES_BY_ID), "genres"
    ):
        ranked = sorted(
            group_rows(rows, "movie_id"),
            key=lambda movie: (-round(model.predict(movie[1][0]), 9), movie[0]),
        )
        for rank, (movie_id, movie_rows) in enumerate(ranked[:10], 1):
            yield movie_id, genres, rank, movie_rows[0]["title"], len(
                movie_rows
            ), mean_rating(movie_rows), model.predict(movie_rows[0])


def recommend_top_movies():
    model = ReferenceModel(rated())
    latest_ts = max(row["ts"] for row in rated())
    for user_id, user_rows in group_rows(rated(), "user_id"):
        unrated = (
            build_feature_row(user_id, movie_id, None, latest_ts)
            for movie_id in MOVIES_BY_ID.keys() - {row["movie_id"] for row in user_rows}
        )
        candidates = sorted(
            (-model.predict(row), row["movie_id"])
            for row in unrated
            if not model.missing(row)
        )
        for rank, (negated_score, movie_id) in enumerate(candidates[:10], 1):
            yield user_id, rank, movie_id, -negated_score


def refit_effect_drift():
    refit_model = ReferenceModel(
        rated() + [build_feature_row(*event[1:5]) for event in rated_events()]
    )
    for factor, old_effects in ReferenceModel(rated()).effects.items():
        deltas = [
            abs(refit_model.effects[factor][value] - effect)
            for value, effect in old_effects.items()
        ]
        yield factor, len(old_effects), len(refit_model.effects[factor]) - len(
            old_effects
        ), 0, fmean(deltas), max(deltas)


def retrain_and_promote():
    split_index = len(rated_events()) - math.ceil(len(rated_events()) / 10)
    history = [(-1, *get_rating_fields(row)) for row in rated()]
    latest_ratings = {
        row[1:3]: row
        for row in sorted(
            history + rated_events()[:split_index], key=itemgetter(4, 0, 3)
        )
    }
    updated_movies = MOVIES_BY_ID | {
        row[1]: row[2:4]
        for row in sorted(TABLES["movie_updates"], key=itemgetter(4, 0))
    }
    scores = []
    for model_name, train_events, catalogue in (
        ("current", history, MOVIES_BY_ID),
        ("candidate", latest_ratings.values(), updated_movies),
    ):
        train, holdout = (
            [
                build_feature_row(*row[1:5], *catalogue.get(row[2], (None, None)))
                for row in rows
            ]
            for rows in (train_events, rated_events()[split_index:])
        )
        scores.append(
            (
                model_name,
                len(train),
                len(holdout),
                *ReferenceModel(train).score(holdout),
            )
        )
    for row in scores:
        yield *row, row == min(scores, key=itemgetter(-1))


def refit_on_development():
    train, test, validation = splits()
    lam = min(
        LAMBDAS, key=lambda lam: round(ReferenceModel(train, lam=lam).score(test)[1], 9)
    )
    model = ReferenceModel(train + test, lam=lam)
    yield lam, model.mu, len(validation), *model.score(validation)


def development_overview():
    rows = splits()[0] + splits()[1]
    yield len(rows), 6, mean_rating(rows), len({row["genres"] for row in rows})


def development_preview():
    rows = sorted(
        splits()[0] + splits()[1], key=itemgetter("user_id", "movie_id", "ts", "rating")
    )
    for row_number, row in enumerate(rows[:6], 1):
        yield row_number, *get_rating_fields(row), row["title"], row["genres"]


def group_mean_per_row():
    train = splits()[0]
    sample = with_rating_counts(
        [
            build_feature_row(*row)
            for row in brute_force.sample_per_movie(list(map(get_rating_fields, train)))
        ],
        train,
    )
    groups = {
        column: dict(group_rows(sample, column))
        for column in (*COUNT_FACTORS, "movie_age", "rating_month", "rating_hour")
    }
    for row in sample:
        yield *get_rating_fields(row), *(
            mean_rating(rows_by_value[row[column]])
            for column, rows_by_value in groups.items()
        )
