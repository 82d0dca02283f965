"""Test title odds against a pure-Python reference that evaluates every possible pairing."""

import random

import pytest

from courtform.operators import draws
from courtform.plans.ratings.jobs import draw_title_odds
from tests import samples
from tests.checks import assert_same_rows, collect_rows


def _reference_bracket_probabilities(ratings: list[float]) -> list[tuple[float, float]]:
    """Return each slot's probabilities of reaching the final and winning the title."""
    brackets = [{slot: 1.0} for slot in range(len(ratings))]

    def win_probability(slot: int, opponents: dict) -> float:
        return sum(
            prob / (1 + 10 ** ((ratings[opponent] - ratings[slot]) / 400))
            for opponent, prob in opponents.items()
        )

    def merge_brackets(upper: dict, lower: dict) -> dict:
        sides = ((upper, lower), (lower, upper))
        return {
            slot: prob * win_probability(slot, opponents)
            for players, opponents in sides
            for slot, prob in players.items()
        }

    while len(brackets) > 1:
        finalists, bye = brackets[0] | brackets[1], brackets[len(brackets) // 2 * 2 :]
        brackets = [*map(merge_brackets, brackets[::2], brackets[1::2]), *bye]
    return [(finalists[slot], brackets[0][slot]) for slot in range(len(ratings))]


def test_title_odds_match_reference_across_draw_sizes_and_ratings(spark):
    rng = random.Random(1)
    ratings_by_tourney = {
        f"T{size}": [rng.gauss(1500, 600) for _ in range(2 * size)]
        for size in (1, 2, 3, 5, 21)
    }
    slots = [
        (tourney_id, slot, rating)
        for tourney_id, ratings in ratings_by_tourney.items()
        for slot, rating in enumerate(ratings)
    ]
    actual = collect_rows(
        draws.compute_title_odds(
            spark.createDataFrame(slots, "tourney_id string, slot long, rating double")
        )
    )
    assert len(actual) == len(slots)
    for row in actual:
        ratings = ratings_by_tourney[row["tourney_id"]]
        expected = _reference_bracket_probabilities(ratings)[
            ratings.index(row["rating"])
        ]
        assert (row["final_chance"], row["title_chance"]) == pytest.approx(
            expected, rel=1e-12, abs=0
        )


def test_title_odds_use_latest_fixtures_and_preseason_ratings_with_unfilled_slots(
    spark, tmp_path
):
    matches = samples.with_row_ids(
        [samples.match(), samples.match(tourney_date=19970106, winner_id=3, loser_id=1)]
    )
    pairings = [(1, 9, 7, 7), (4, 9, 2, None), (2, 3, 1, 3), (3, 20, 1, 8)]
    fixtures = [
        dict(
            zip(("fixture_id", "match_num", "player_1", "player_2"), pairing),
            tourney_id="D",
            tourney_date=19971201,
        )
        for pairing in pairings
    ]
    entrants = [
        (3, 1, 2, 1, 1516.0),
        (3, 2, 2, 3, 1500.0),
        (9, 1, 4, 2, 1484.0),
        (9, 2, 4, None, 1500.0),
    ]
    entrants += [(20, 1, 3, 1, 1516.0), (20, 2, 3, 8, 1500.0)]
    actual_df = draw_title_odds(
        spark,
        samples.write_tables(tmp_path, tour_matches=matches, upcoming_matches=fixtures),
    )
    probabilities = _reference_bracket_probabilities(
        [entrant[-1] for entrant in entrants]
    )
    assert_same_rows(
        actual_df,
        [
            dict(zip(actual_df.columns, ("D", *entrant, *odds)))
            for entrant, odds in zip(entrants, probabilities)
        ],
    )
