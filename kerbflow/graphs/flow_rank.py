"""PageRank of locations, with the vehicles' moves as weighted links.

In every iteration, the score that travels along no link is shared by all locations alike. That
share depends on a sum over all locations, which would stop the job once per iteration. But scores
are linear in the shares: a location's *reach* after k steps is what arrives there over k links if
every location starts with 1, and its score is its reaches weighted by the shares. So reaches are
computed first, in an unbroken chain of joins, and the shares afterwards from their sums.
"""

import functools
import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from kerbflow.functions.grid import fine_location
from kerbflow.operators.filters import has_position
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.operators.tracks import track_points, with_previous_within_gap
from kerbflow.schema import LOCATION
from kerbflow.workspace import checkpointed

STEPS_PER_CHECKPOINT = 5

_ORIGIN_COLUMNS = ("previous_latitude", "previous_longitude")


def count_transitions(readings: DataFrame, max_gap_seconds: int = 10) -> DataFrame:
    """The number of ``moves`` from each fine location, ``previous_*``, to each other one."""
    rounded = readings.filter(has_position()).withColumns(fine_location())
    steps = with_previous_within_gap(
        track_points(rounded, LOCATION), LOCATION, max_gap_seconds
    )
    north, east = (
        col(before) != col(now) for before, now in zip(_ORIGIN_COLUMNS, LOCATION)
    )
    return (
        steps.filter(north | east)
        .groupBy(*_ORIGIN_COLUMNS, *LOCATION)
        .agg(count("*").alias("moves"))
    )


def rank_locations(
    moves: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Each location's ``moves_in``, ``moves_out`` and ``score``; the scores add up to 1.

    A location without moves out passes its score on to all locations alike.
    """
    moves = checkpointed(moves)
    zero = lit(0)
    ends = moves.select(*LOCATION, "moves", zero).union(
        moves.select(*_ORIGIN_COLUMNS, zero, "moves")
    )
    counts = [F.sum(name).alias(name) for name in ("moves_in", "moves_out")]
    locations = checkpointed(
        ends.toDF(*LOCATION, "moves_in", "moves_out").groupBy(*LOCATION).agg(*counts)
    )
    links = _build_weighted_edges(moves, locations, damping)

    names = [f"reach_{steps}" for steps in range(iterations + 1)]
    tables = [locations.withColumn(names[0], lit(1.0))]
    for steps in itertools.batched(itertools.pairwise(names), STEPS_PER_CHECKPOINT):
        tables.append(checkpointed(_propagate_scores(tables[-1], links, steps)))
    reaches = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tables
    )

    shares = _compute_teleport_scores(
        reaches.agg(*(zeroifnull(F.sum(name)) for name in names)).first()
    )
    # What was shared out first has travelled farthest.
    score = " + ".join(
        f"sum({name}) * {share}D" for name, share in zip(names, reversed(shares))
    )
    return reaches.groupBy(*LOCATION).agg(*counts, expr(score).alias("score"))


def _build_weighted_edges(
    moves: DataFrame, locations: DataFrame, damping: float
) -> DataFrame:
    """The ``weight`` that each link passes on, and a link without one from each location to itself.

    Those keep a location that nothing flows into, and carry its earlier reaches along.
    """
    origins = locations.select(*LOCATION, "moves_out").toDF(
        *_ORIGIN_COLUMNS, "moves_out"
    )
    weighted = moves.join(
        broadcast_if_small(origins, origins.count()), list(_ORIGIN_COLUMNS)
    ).select(
        *_ORIGIN_COLUMNS,
        *LOCATION,
        (damping * col("moves") / col("moves_out")).alias("weight"),
    )
    links = checkpointed(
        weighted.union(locations.select(*LOCATION, *LOCATION, lit(None)))
    )
    return broadcast_if_small(links, links.count())


def _propagate_scores(
    reach: DataFrame, links: DataFrame, steps: Sequence[Sequence[str]]
) -> DataFrame:
    """For each pair of column names in ``steps``, the second reach from the first."""
    carried = []
    for before, after in steps:
        reach = (
            reach.withColumnsRenamed(dict(zip(LOCATION, _ORIGIN_COLUMNS)))
            .join(links, list(_ORIGIN_COLUMNS))
            .groupBy(*LOCATION)
            .agg(*carried, expr(f"coalesce(sum({before} * weight), 0) AS {after}"))
        )
        carried.append(expr(f"max({after}) FILTER (WHERE weight IS NULL) AS {after}"))
    return reach


def _compute_teleport_scores(total_reach: Sequence[float]) -> list[float]:
    """What every location is given at the start and in each iteration, so that scores add to 1."""
    locations, shares = total_reach[0] or 1, []
    for iteration in range(len(total_reach)):
        along_links = math.sumprod(reversed(shares), total_reach[1 : iteration + 1])
        shares.append((1 - along_links) / locations)
    return shares
