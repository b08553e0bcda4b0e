"""Greedy maximum coverage: select up to k sets that cover as many elements as possible."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, desc

from topicstream.operators.joins import join_lookup
from topicstream.sources.scratch import materialize


def greedy_cover(memberships: DataFrame, max_sets: int) -> list[tuple[int, int]]:
    """Return up to ``max_sets`` owners, each with the number of elements it newly covers.

    ``memberships`` has one row per ``owner`` and ``element`` of its set. Each step selects the set
    with the highest marginal gain, breaking ties by lowest owner. A set's size bounds its gain, so
    only the largest sets are searched. The size threshold is lowered if the best gain is below it.
    """
    memberships = materialize(memberships)
    set_sizes = memberships.groupBy("owner").agg(count("*").alias("size"))
    largest_sets = set_sizes.orderBy(desc("size")).take(4 * max_sets)
    min_size = largest_sets[-1].size if largest_sets else 0

    def filter_by_min_size(size: int) -> DataFrame:
        return materialize(
            join_lookup(
                memberships, set_sizes.filter(col("size") >= size), "owner", "semi"
            )
        )

    candidates = filter_by_min_size(min_size)
    selected: dict[int, int] = {}
    while len(selected) < max_sets:
        best = _find_best_candidate(candidates, list(selected))
        gain = best.gain if best else 0
        if gain < min_size:
            min_size = gain // 2
            candidates = filter_by_min_size(min_size)
        elif best is None:
            break
        else:
            selected[best.owner] = gain
    return list(selected.items())


def _find_best_candidate(memberships: DataFrame, selected: list[int]) -> Row | None:
    covered = memberships.filter(col("owner").isin(selected)).select("element")
    uncovered = join_lookup(memberships, covered, "element", "anti")
    gains = uncovered.groupBy("owner").agg(count("*").alias("gain"))
    return gains.orderBy(desc("gain"), "owner").first()
